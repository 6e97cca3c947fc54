-- Discharges per facility and month, and those followed by another admission of the patient within 30 days.
WITH discharges AS (
  SELECT DISTINCT * FROM admissions
  WHERE is_valid = 1 AND status_code = 16 AND facility_id IS NOT NULL AND discharge_ts >= admit_ts),
judged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM admissions a WHERE a.is_valid = 1 AND a.patient_id = d.patient_id
                      AND a.admit_ts > d.discharge_ts AND a.admit_ts <= d.discharge_ts + INTERVAL 720 HOUR) AS back
  FROM discharges d)
SELECT facility_id, CAST(year(discharge_ts) AS INTEGER) AS year, CAST(month(discharge_ts) AS INTEGER) AS month, COUNT(*) AS discharge_count,
       COUNT(*) FILTER (back) AS readmitted_count, COUNT(*) FILTER (back) / COUNT(*) AS readmission_rate,
       MAX(date_trunc('month', discharge_ts)) + INTERVAL 1 MONTH + INTERVAL 30 DAY <= (SELECT MAX(admit_ts) FROM admissions) AS follow_up_complete
FROM judged GROUP BY 1, 2, 3
