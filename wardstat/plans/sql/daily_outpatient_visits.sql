-- Yesterday's valid episodes with a patient, per facility named by its valid master rows.
SELECT CAST(e.entry_ts AS DATE) AS report_date, e.facility_id, f.facility_name, COUNT(e.patient_id) AS visit_count
FROM episodes e JOIN facilities f ON e.facility_id = f.facility_id AND f.is_valid = 1
WHERE e.is_valid = 1 AND CAST(e.entry_ts AS DATE) = DATE '${day}'
GROUP BY ALL
