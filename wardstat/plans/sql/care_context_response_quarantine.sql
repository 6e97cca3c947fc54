-- Linking callbacks whose response body is NULL or not valid JSON.
SELECT log_id, facility_code, entry_ts, CASE WHEN response_body IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM care_context_log
WHERE api_key = 'on-add_care_context' AND (response_body IS NULL OR NOT json_valid(response_body))
