-- Daily outpatient visits for every day of the data's range.
SELECT CAST(e.entry_ts AS DATE) AS report_date, e.facility_id, f.facility_name, COUNT(e.patient_id) AS visit_count
FROM episodes e JOIN facilities f ON e.facility_id = f.facility_id AND f.is_valid = 1
WHERE e.is_valid = 1
GROUP BY ALL
