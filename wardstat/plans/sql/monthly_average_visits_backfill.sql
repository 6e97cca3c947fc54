-- Monthly average visits for every month with data, each month to 00:00 on its last day.
SELECT year(entry_ts) AS year, month(entry_ts) AS month, facility_id,
       CAST(round(COUNT(patient_id) / dayofmonth(last_day(entry_ts))) AS INTEGER) AS average_visits,
       (SELECT CAST(date_trunc('month', max(entry_ts)) + INTERVAL 1 MONTH AS TIMESTAMP) FROM episodes) AS run_ts
FROM episodes
WHERE is_valid = 1 AND facility_id IS NOT NULL AND dayofweek(entry_ts) <> 0
  AND (CAST(entry_ts AS DATE) < last_day(entry_ts) OR entry_ts = CAST(CAST(entry_ts AS DATE) AS TIMESTAMP))
GROUP BY year(entry_ts), month(entry_ts), facility_id, dayofmonth(last_day(entry_ts))
