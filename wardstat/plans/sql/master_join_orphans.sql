-- Candidate fact rows the master joins drop: NULL key, unknown key, or only invalid master rows.
WITH f AS (SELECT facility_id AS k, bool_or(COALESCE(is_valid = 1, false)) AS any_valid FROM facilities
           WHERE facility_id IS NOT NULL GROUP BY 1),
t AS (SELECT test_code AS k, bool_or(COALESCE(is_valid = 1, false)) AS any_valid FROM lab_tests
      WHERE test_code IS NOT NULL GROUP BY 1),
m AS (SELECT mode_id AS k, bool_or(COALESCE(is_valid = 1, false)) AS any_valid FROM payment_modes
      WHERE mode_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT 'episodes' AS source_table, e.facility_id AS key_value, f.any_valid, f.k IS NULL AS unknown
  FROM episodes e LEFT JOIN f ON e.facility_id = f.k WHERE e.is_valid = 1
  UNION ALL
  SELECT 'lab_requisitions', r.test_code, t.any_valid, t.k IS NULL FROM lab_requisitions r
  LEFT JOIN t ON r.test_code = t.k WHERE r.is_valid = 1
  UNION ALL
  SELECT 'payments', p.mode_id, m.any_valid, m.k IS NULL FROM payments p
  LEFT JOIN m ON p.mode_id = m.k WHERE p.is_valid = 1 AND p.payment_status = 1)
SELECT source_table, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' WHEN unknown THEN 'unknown' ELSE 'invalid' END AS reason,
       COUNT(*) AS orphan_rows
FROM c WHERE key_value IS NULL OR unknown OR NOT any_valid
GROUP BY ALL
