-- Qualifying rows recorded after the midnight run of their day, per table, facility and day.
WITH r AS (
  SELECT 'episodes' AS source_table, facility_id, CAST(entry_ts AS DATE) AS report_date, recorded_ts FROM episodes
  WHERE is_valid = 1 AND facility_id IS NOT NULL
  UNION ALL
  SELECT 'prescriptions', facility_id, CAST(entry_ts AS DATE), recorded_ts FROM prescriptions
  WHERE is_valid = 1 AND is_autosave = 0 AND facility_id IS NOT NULL
  UNION ALL
  SELECT 'payments', facility_id, CAST(receipt_ts AS DATE), recorded_ts FROM payments
  WHERE is_valid = 1 AND payment_status = 1 AND facility_id IS NOT NULL)
SELECT source_table, facility_id, report_date, COUNT(*) AS final_rows,
       COUNT(*) FILTER (WHERE recorded_ts < CAST(report_date + 1 AS TIMESTAMP)) AS on_time_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE recorded_ts < CAST(report_date + 1 AS TIMESTAMP)) AS missed_rows
FROM r GROUP BY ALL
HAVING COUNT(*) - COUNT(*) FILTER (WHERE recorded_ts < CAST(report_date + 1 AS TIMESTAMP)) > 0
