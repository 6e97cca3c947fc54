-- Yesterday's valid requisitions paired with every valid master row of their code.
SELECT CAST(r.entry_ts AS DATE) AS report_date, r.facility_id, r.test_code, t.test_name, COUNT(*) AS test_count
FROM lab_requisitions r JOIN lab_tests t ON r.test_code = t.test_code AND t.is_valid = 1
WHERE r.is_valid = 1 AND r.facility_id IS NOT NULL AND CAST(r.entry_ts AS DATE) = DATE '${day}'
GROUP BY ALL
