-- The health-exchange report, or no rows when a linking candidate's body is present but not JSON.
WITH ${exchange_sides}
SELECT report_date, facility_code, record_count, token_count FROM rec JOIN tok USING (report_date, facility_code)
WHERE NOT EXISTS (
  SELECT 1 FROM care_context_log
  WHERE api_key = 'on-add_care_context' AND status = '1' AND is_valid = 1
    AND CAST(entry_ts AS DATE) = DATE '${day}' AND response_body IS NOT NULL AND NOT json_valid(response_body))
