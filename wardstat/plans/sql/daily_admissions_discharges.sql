-- Yesterday's admissions beside status-16 discharges, facilities with both sides only.
WITH a AS (
  SELECT facility_id, COUNT(admission_no) AS admission_count FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND CAST(admit_ts AS DATE) = DATE '${day}' GROUP BY ALL),
d AS (
  SELECT facility_id, COUNT(admission_no) AS discharge_count FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND status_code = 16 AND CAST(discharge_ts AS DATE) = DATE '${day}'
  GROUP BY ALL)
SELECT DATE '${day}' AS report_date, a.facility_id, admission_count, discharge_count FROM a JOIN d USING (facility_id)
