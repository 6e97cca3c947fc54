-- Shared CTEs: successful linking callbacks (last acknowledgement wins) and issued tokens.
records AS (
  SELECT facility_code, CAST(entry_ts AS DATE) AS report_date FROM care_context_log
  WHERE api_key = 'on-add_care_context' AND status = '1' AND is_valid = 1
    AND (CASE WHEN NOT json_valid(response_body) THEN NULL
              WHEN response_body LIKE '%"acknowledgement"%"acknowledgement"%'
              THEN regexp_extract(response_body, '(?s)^.*"acknowledgement"\s*:\s*\{\s*"status"\s*:\s*"([^"\\]*)"', 1)
              ELSE json_extract_string(response_body, '$.acknowledgement.status') END) = 'SUCCESS'),
tokens AS (
  SELECT facility_code, CAST(entry_ts AS DATE) AS report_date FROM profile_share_log
  WHERE api_key = 'ON_PROFILE_SHARE_HIP' AND status = '1' AND request_body IS NOT NULL
    AND NOT contains(request_body, '"tokenNumber":"00')),
rec AS (SELECT report_date, facility_code, COUNT(*) AS record_count FROM records
        WHERE facility_code IS NOT NULL ${day_filter} GROUP BY ALL),
tok AS (SELECT report_date, facility_code, COUNT(*) AS token_count FROM tokens
        WHERE facility_code IS NOT NULL ${day_filter} GROUP BY ALL)
