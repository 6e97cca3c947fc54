-- Last month's valid non-Sunday visits (to 00:00 on its last day) over its calendar days, rounded.
SELECT ${month_year} AS year, ${month_month} AS month, facility_id,
       CAST(round(COUNT(patient_id) / ${month_days}) AS INTEGER) AS average_visits, TIMESTAMP '${run_ts}' AS run_ts
FROM episodes
WHERE is_valid = 1 AND facility_id IS NOT NULL AND dayofweek(entry_ts) <> 0
  AND entry_ts >= TIMESTAMP '${month_first} 00:00:00' AND entry_ts <= TIMESTAMP '${month_last} 00:00:00'
GROUP BY facility_id
