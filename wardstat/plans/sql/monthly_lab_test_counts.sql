-- Last month's valid requisitions per facility and valid test.
SELECT year(r.entry_ts) AS year, month(r.entry_ts) AS month, r.facility_id, r.test_code, t.test_name,
       COUNT(*) AS test_count
FROM lab_requisitions r JOIN lab_tests t ON r.test_code = t.test_code AND t.is_valid = 1
WHERE r.is_valid = 1 AND r.facility_id IS NOT NULL
  AND r.entry_ts >= TIMESTAMP '${month_first} 00:00:00' AND r.entry_ts < TIMESTAMP '${run_month_first} 00:00:00'
GROUP BY ALL
