-- Valid requisitions of valid tests per day and valid facility.
SELECT CAST(r.entry_ts AS DATE) AS report_date, r.facility_id, f.facility_name, COUNT(*) AS requisition_count
FROM lab_requisitions r JOIN facilities f ON f.facility_id = r.facility_id AND f.is_valid = 1
WHERE r.is_valid = 1 AND r.test_code IN (SELECT test_code FROM lab_tests WHERE is_valid = 1)
GROUP BY ALL
