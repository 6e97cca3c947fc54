-- Runs of dates on which a patient holds one drug from two or more facilities.
WITH ${saved_prescriptions},
drugs AS (
  SELECT patient_id, facility_id, CAST(entry_ts AS DATE) AS first, unnest(json_extract(ehr_json, '$.drugs[*]')) AS drug
  FROM saved WHERE patient_id IS NOT NULL),
courses AS (
  SELECT patient_id, facility_id, first, drug ->> '$.name' AS drug_name,
         CASE WHEN json_type(drug, '$.days') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(drug -> '$.days' AS BIGINT) END AS days
  FROM drugs WHERE json_type(drug, '$.name') = 'VARCHAR'),
covered AS (
  SELECT DISTINCT patient_id, drug_name, facility_id, first + CAST(n AS INTEGER) AS day
  FROM courses, range(366) AS later(n) WHERE days BETWEEN 1 AND 366 AND n < days),
doubled AS (SELECT patient_id, drug_name, day FROM covered GROUP BY ALL HAVING COUNT(*) > 1),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY patient_id, drug_name ORDER BY day) AS INTEGER) AS run FROM doubled)
SELECT r.patient_id, r.drug_name, MIN(r.day) AS overlap_start, MAX(r.day) AS overlap_end, COUNT(DISTINCT r.day) AS overlap_days,
       COUNT(DISTINCT c.facility_id) AS hospital_count
FROM runs r JOIN covered c ON c.patient_id = r.patient_id AND c.drug_name = r.drug_name AND c.day = r.day
GROUP BY r.patient_id, r.drug_name, r.run
