-- Patients per facility, day and diagnosis beside the week from nine to three days before, and whether they stand out.
WITH ${saved_prescriptions},
codes AS (
  SELECT DISTINCT facility_id, CAST(entry_ts AS DATE) AS report_date, patient_id, unnest(json_extract(ehr_json, '$.diagnosis[*]')) AS entry
  FROM saved WHERE patient_id IS NOT NULL),
cases AS (
  SELECT facility_id, report_date, entry ->> '$.code' AS diagnosis_code, COUNT(DISTINCT patient_id) AS case_count
  FROM codes WHERE json_type(entry, '$.code') = 'VARCHAR' GROUP BY ALL),
baseline AS (
  SELECT c.facility_id, c.report_date, c.diagnosis_code, c.case_count, AVG(COALESCE(b.case_count, 0)) AS mean, STDDEV_SAMP(COALESCE(b.case_count, 0)) AS deviation
  FROM cases c CROSS JOIN generate_series(3, 9) AS g(back)
  LEFT JOIN cases b ON b.facility_id = c.facility_id AND b.diagnosis_code = c.diagnosis_code AND b.report_date = c.report_date - CAST(back AS INTEGER)
  GROUP BY ALL)
SELECT facility_id, report_date, diagnosis_code, case_count, CASE WHEN complete THEN mean END AS baseline_mean,
       complete AND case_count >= 3 AND case_count > mean + 3 * deviation + 1e-9 AS alert
FROM (SELECT *, report_date - 9 >= (SELECT MIN(CAST(entry_ts AS DATE)) FROM prescriptions) AS complete FROM baseline)
