-- Rows of the visit-history target per day of the range, zero for empty days.
WITH target AS (
  SELECT CAST(entry_ts AS DATE) AS report_date, facility_id FROM episodes
  WHERE is_valid = 1 AND facility_id IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d))
SELECT days.report_date, COUNT(target.facility_id) AS row_count
FROM days LEFT JOIN target ON days.report_date = target.report_date GROUP BY ALL
