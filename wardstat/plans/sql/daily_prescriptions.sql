-- Yesterday's valid saved prescriptions with a patient, per facility.
SELECT CAST(entry_ts AS DATE) AS report_date, facility_id, COUNT(patient_id) AS prescription_count
FROM prescriptions
WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL AND CAST(entry_ts AS DATE) = DATE '${day}'
GROUP BY ALL
