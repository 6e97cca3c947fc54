-- Yesterday's totals per facility and mode over the days of the run date's month, rounded.
SELECT CAST(p.receipt_ts AS DATE) AS report_date, p.facility_id, m.mode_name,
       CAST(round(SUM(p.amount) / ${run_month_days}) AS BIGINT) AS average_amount,
       ${day_year} AS year, ${day_month} AS month
FROM payments p JOIN payment_modes m ON p.mode_id = m.mode_id AND m.is_valid = 1
WHERE p.is_valid = 1 AND p.payment_status = 1 AND p.facility_id IS NOT NULL
  AND CAST(p.receipt_ts AS DATE) = DATE '${day}'
GROUP BY ALL
