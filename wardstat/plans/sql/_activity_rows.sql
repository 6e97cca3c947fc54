-- Shared CTE: one narrow row per qualifying fact row, tagged with its measure.
rows AS (
  SELECT facility_id, CAST(entry_ts AS DATE) AS d, 1 AS v, 0 AS rx, 0 AS lab, 0 AS adm, 0 AS dis, NULL::DECIMAL(18,2) AS amt
  FROM episodes WHERE is_valid = 1 AND patient_id IS NOT NULL AND facility_id IS NOT NULL
  UNION ALL
  SELECT facility_id, CAST(entry_ts AS DATE), 0, 1, 0, 0, 0, NULL FROM prescriptions
  WHERE is_valid = 1 AND is_autosave = 0 AND patient_id IS NOT NULL AND facility_id IS NOT NULL
  UNION ALL
  SELECT facility_id, CAST(entry_ts AS DATE), 0, 0, 1, 0, 0, NULL FROM lab_requisitions r
  WHERE is_valid = 1 AND facility_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM lab_tests t WHERE t.test_code = r.test_code AND t.is_valid = 1)
  UNION ALL
  SELECT facility_id, CAST(admit_ts AS DATE), 0, 0, 0, 1, 0, NULL FROM admissions
  WHERE is_valid = 1 AND admission_no IS NOT NULL AND facility_id IS NOT NULL
  UNION ALL
  SELECT facility_id, CAST(discharge_ts AS DATE), 0, 0, 0, 0, 1, NULL FROM admissions
  WHERE is_valid = 1 AND status_code = 16 AND discharge_ts IS NOT NULL AND admission_no IS NOT NULL
    AND facility_id IS NOT NULL
  UNION ALL
  SELECT facility_id, CAST(receipt_ts AS DATE), 0, 0, 0, 0, 0, amount FROM payments p
  WHERE is_valid = 1 AND payment_status = 1 AND facility_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM payment_modes m WHERE m.mode_id = p.mode_id AND m.is_valid = 1))
