-- Daily admissions beside status-16 discharges for every day, both sides present.
WITH a AS (
  SELECT CAST(admit_ts AS DATE) AS report_date, facility_id, COUNT(admission_no) AS admission_count FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL GROUP BY ALL),
d AS (
  SELECT CAST(discharge_ts AS DATE) AS report_date, facility_id, COUNT(admission_no) AS discharge_count FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND status_code = 16 AND discharge_ts IS NOT NULL GROUP BY ALL)
SELECT report_date, facility_id, admission_count, discharge_count FROM a JOIN d USING (report_date, facility_id)
