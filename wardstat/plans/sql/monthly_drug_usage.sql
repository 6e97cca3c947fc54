-- Prescriptions, patients and treatment days per facility, month and drug name.
WITH ${saved_prescriptions},
drugs AS (
  SELECT rx_id, facility_id, patient_id, entry_ts, unnest(json_extract(ehr_json, '$.drugs[*]')) AS drug FROM saved)
SELECT facility_id, CAST(year(entry_ts) AS INTEGER) AS year, CAST(month(entry_ts) AS INTEGER) AS month, drug ->> '$.name' AS drug_name,
       COUNT(DISTINCT rx_id) AS prescription_count, COUNT(DISTINCT patient_id) AS patient_count,
       CAST(SUM(CASE WHEN json_type(drug, '$.days') IN ('UBIGINT', 'BIGINT') THEN CAST(drug -> '$.days' AS BIGINT) ELSE 0 END) AS BIGINT) AS treatment_days
FROM drugs WHERE json_type(drug, '$.name') = 'VARCHAR' GROUP BY 1, 2, 3, 4
