-- Failed linking attempts per day, facility code and first cause that applies, beside all attempts.
WITH attempts AS (
  SELECT CAST(entry_ts AS DATE) AS report_date, facility_code, response_body AS body, status,
         CASE WHEN json_valid(response_body) THEN
           CASE WHEN response_body LIKE '%"acknowledgement"%"acknowledgement"%'
                THEN regexp_extract(response_body, '(?s)^.*"acknowledgement"\s*:\s*\{\s*"status"\s*:\s*"([^"\\]*)"', 1)
                ELSE json_extract_string(response_body, '$.acknowledgement.status') END END AS ack,
         CASE WHEN json_valid(response_body) THEN json_extract_string(response_body, '$.error.code') END AS code
  FROM care_context_log WHERE api_key = 'on-add_care_context' AND is_valid = 1),
judged AS (
  SELECT *, CASE WHEN status = '1' AND ack = 'SUCCESS' THEN NULL WHEN body IS NULL THEN 'no_body'
                 WHEN NOT json_valid(body) THEN 'malformed' WHEN code IS NOT NULL THEN 'error' ELSE 'other' END AS reason
  FROM attempts),
counted AS (
  SELECT report_date, facility_code, reason, CASE WHEN reason = 'error' THEN code END AS error_code, COUNT(*) AS failed_count
  FROM judged GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(SUM(failed_count) OVER (PARTITION BY report_date, facility_code) AS BIGINT) AS attempt_count FROM counted) WHERE reason IS NOT NULL
