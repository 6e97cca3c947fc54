-- Runs of three and more days without a row of a valid facility in a source: all days, without those that have rows.
WITH seen AS (
  SELECT DISTINCT 'episodes' AS source_table, facility_id, CAST(entry_ts AS DATE) AS day FROM episodes
  UNION SELECT 'prescriptions', facility_id, CAST(entry_ts AS DATE) FROM prescriptions
  UNION SELECT 'lab_requisitions', facility_id, CAST(entry_ts AS DATE) FROM lab_requisitions
  UNION SELECT 'payments', facility_id, CAST(receipt_ts AS DATE) FROM payments),
ends AS (SELECT source_table, MAX(day) AS last FROM seen GROUP BY ALL),
firsts AS (
  SELECT source_table, facility_id, MIN(day) AS first FROM seen
  WHERE facility_id IN (SELECT facility_id FROM facilities WHERE is_valid = 1) GROUP BY ALL),
silent AS (
  SELECT source_table, facility_id, CAST(d AS DATE) AS day, last
  FROM firsts JOIN ends USING (source_table), unnest(generate_series(first, last, INTERVAL 1 DAY)) AS g(d)
  WHERE (source_table, facility_id, CAST(d AS DATE)) NOT IN (SELECT (source_table, facility_id, day) FROM seen WHERE facility_id IS NOT NULL)),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY source_table, facility_id ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT source_table, facility_id, MIN(day) AS gap_start, MAX(day) AS gap_end, COUNT(*) AS silent_days, MAX(day) = MAX(last) AS still_silent
FROM numbered GROUP BY source_table, facility_id, run HAVING COUNT(*) >= 3
