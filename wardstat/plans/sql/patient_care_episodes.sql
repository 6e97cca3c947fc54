-- Contacts of each patient at all facilities, joined while the dates they cover are at most 30 days apart.
WITH contacts AS (
  SELECT DISTINCT 'visit' AS kind, episode_no AS id, patient_id, facility_id, CAST(entry_ts AS DATE) AS first, CAST(entry_ts AS DATE) AS last
  FROM episodes WHERE is_valid = 1 AND patient_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'prescription', rx_id, patient_id, facility_id, CAST(entry_ts AS DATE), CAST(entry_ts AS DATE)
  FROM prescriptions WHERE is_valid = 1 AND is_autosave = 0 AND patient_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'requisition', req_no, patient_id, facility_id, CAST(entry_ts AS DATE), CAST(entry_ts AS DATE)
  FROM lab_requisitions WHERE is_valid = 1 AND patient_id IS NOT NULL
  UNION ALL
  SELECT 'stay', NULL, patient_id, facility_id, CAST(admit_ts AS DATE),
         CASE WHEN discharge_ts >= admit_ts THEN CAST(discharge_ts AS DATE) ELSE CAST(admit_ts AS DATE) END
  FROM (SELECT DISTINCT * FROM admissions) WHERE is_valid = 1 AND patient_id IS NOT NULL),
covered AS (
  SELECT *, MAX(last) OVER (PARTITION BY patient_id ORDER BY first, last, kind, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM contacts),
numbered AS (
  SELECT *, COUNT(*) FILTER (before IS NULL OR first - before > 30) OVER (PARTITION BY patient_id ORDER BY first) AS number FROM covered)
SELECT patient_id, MIN(first) AS start_date, MAX(last) AS end_date, COUNT(*) FILTER (kind = 'visit') AS visit_count,
       COUNT(*) FILTER (kind = 'prescription') AS prescription_count, COUNT(*) FILTER (kind = 'requisition') AS requisition_count,
       COUNT(*) FILTER (kind = 'stay') AS stay_count, COUNT(DISTINCT facility_id) AS hospital_count
FROM numbered GROUP BY patient_id, number
