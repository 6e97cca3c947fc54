-- What a refresh of the central tables does with every source row.
WITH judged AS (
  SELECT 'episodes' AS source_table, copies,
         CASE WHEN facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) THEN 'no_hospital'
         ELSE 'loaded' END AS outcome
  FROM (SELECT *, COUNT(*) AS copies FROM episodes GROUP BY ALL)
  UNION ALL
  SELECT 'prescriptions' AS source_table, copies,
         CASE WHEN facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) THEN 'no_hospital'
         ELSE 'loaded' END AS outcome
  FROM (SELECT *, COUNT(*) AS copies FROM prescriptions GROUP BY ALL)
  UNION ALL
  SELECT 'lab_requisitions' AS source_table, copies,
         CASE WHEN facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) THEN 'no_hospital'
         WHEN test_code NOT IN (SELECT test_code FROM lab_tests) OR test_code IS NULL THEN 'unknown_code'
         ELSE 'loaded' END AS outcome
  FROM (SELECT *, COUNT(*) AS copies FROM lab_requisitions GROUP BY ALL)
  UNION ALL
  SELECT 'admissions' AS source_table, copies,
         CASE WHEN facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) THEN 'no_hospital'
         WHEN discharge_ts < admit_ts THEN 'bad_period'
         ELSE 'loaded' END AS outcome
  FROM (SELECT *, COUNT(*) AS copies FROM admissions GROUP BY ALL)
  UNION ALL
  SELECT 'payments' AS source_table, copies,
         CASE WHEN facility_id IS NULL OR facility_id NOT IN (SELECT facility_id FROM facilities) THEN 'no_hospital'
         WHEN mode_id NOT IN (SELECT mode_id FROM payment_modes) OR mode_id IS NULL THEN 'unknown_code'
         ELSE 'loaded' END AS outcome
  FROM (SELECT *, COUNT(*) AS copies FROM payments GROUP BY ALL))
SELECT source_table, outcome, COUNT(*) AS row_count FROM judged GROUP BY ALL
UNION ALL
SELECT source_table, 'repeated', CAST(SUM(copies - 1) AS BIGINT) FROM judged GROUP BY source_table HAVING SUM(copies) > COUNT(*)
