-- Different outpatients per facility and month, split by whether their first visit there lies in that month.
WITH visits AS (
  SELECT facility_id, patient_id, date_trunc('month', entry_ts) AS month, MIN(date_trunc('month', entry_ts)) OVER (PARTITION BY facility_id, patient_id) AS first
  FROM episodes WHERE is_valid = 1 AND facility_id IS NOT NULL AND patient_id IS NOT NULL)
SELECT facility_id, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month, COUNT(DISTINCT patient_id) AS patient_count,
       COUNT(DISTINCT patient_id) FILTER (month = first) AS new_count, COUNT(DISTINCT patient_id) FILTER (month > first) AS returning_count
FROM visits GROUP BY 1, 2, 3
