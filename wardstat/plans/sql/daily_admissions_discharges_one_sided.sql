-- Yesterday's admissions and status-16 discharges, either side present, zero on the other.
WITH a AS (
  SELECT facility_id, COUNT(admission_no) AS admission_count FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND CAST(admit_ts AS DATE) = DATE '${day}' GROUP BY ALL),
d AS (
  SELECT facility_id, COUNT(admission_no) AS discharge_count FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND status_code = 16 AND CAST(discharge_ts AS DATE) = DATE '${day}'
  GROUP BY ALL)
SELECT DATE '${day}' AS report_date, COALESCE(a.facility_id, d.facility_id) AS facility_id,
       COALESCE(admission_count, 0) AS admission_count, COALESCE(discharge_count, 0) AS discharge_count
FROM a FULL JOIN d ON a.facility_id = d.facility_id
