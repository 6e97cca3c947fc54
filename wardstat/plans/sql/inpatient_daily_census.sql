-- Different inpatients per facility at the end of each day, by looking at every day and stay.
WITH days AS (SELECT CAST(unnest(generate_series(MIN(CAST(admit_ts AS DATE)), MAX(CAST(admit_ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS report_date FROM admissions)
SELECT report_date, facility_id, COUNT(DISTINCT patient_id) AS inpatient_count
FROM admissions JOIN days ON admit_ts < report_date + INTERVAL 1 DAY AND COALESCE(discharge_ts >= report_date + INTERVAL 1 DAY, true)
WHERE is_valid = 1 AND facility_id IS NOT NULL AND (discharge_ts >= admit_ts OR discharge_ts IS NULL AND status_code = 12)
GROUP BY ALL
