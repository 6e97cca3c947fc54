-- Each day's totals over the length of the month of the following day, rounded.
SELECT CAST(p.receipt_ts AS DATE) AS report_date, p.facility_id, m.mode_name,
       CAST(round(SUM(p.amount) / dayofmonth(last_day(CAST(p.receipt_ts AS DATE) + 1))) AS BIGINT) AS average_amount,
       year(p.receipt_ts) AS year, month(p.receipt_ts) AS month
FROM payments p JOIN payment_modes m ON p.mode_id = m.mode_id AND m.is_valid = 1
WHERE p.is_valid = 1 AND p.payment_status = 1 AND p.facility_id IS NOT NULL
GROUP BY CAST(p.receipt_ts AS DATE), p.facility_id, m.mode_name, year(p.receipt_ts), month(p.receipt_ts)
