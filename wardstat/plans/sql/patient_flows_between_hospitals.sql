-- Different patients with a contact at one facility and a later one, within 30 days, at another.
WITH contacts AS (
  SELECT patient_id, facility_id, CAST(entry_ts AS DATE) AS day, 0 AS admitted FROM episodes
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL
  UNION
  SELECT patient_id, facility_id, CAST(admit_ts AS DATE), 1 FROM admissions
  WHERE is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL)
SELECT a.facility_id AS from_facility_id, b.facility_id AS to_facility_id, COUNT(DISTINCT a.patient_id) AS patient_count,
       COUNT(DISTINCT a.patient_id) FILTER (b.admitted = 1) AS admitted_count
FROM contacts a JOIN contacts b ON a.patient_id = b.patient_id AND a.facility_id <> b.facility_id AND b.day - a.day BETWEEN 1 AND 30
GROUP BY ALL
