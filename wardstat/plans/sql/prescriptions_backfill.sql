-- Daily saved prescriptions for every day of the data's range.
SELECT CAST(entry_ts AS DATE) AS report_date, facility_id, COUNT(patient_id) AS prescription_count
FROM prescriptions WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL
GROUP BY ALL
