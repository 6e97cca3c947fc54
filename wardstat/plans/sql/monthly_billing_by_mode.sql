-- Last month's valid paid receipts summed per facility and valid mode name.
SELECT ${month_year} AS year, ${month_month} AS month, p.facility_id, m.mode_name,
       CAST(SUM(p.amount) AS DECIMAL(28,2)) AS total_amount
FROM payments p JOIN payment_modes m ON p.mode_id = m.mode_id AND m.is_valid = 1
WHERE p.is_valid = 1 AND p.payment_status = 1 AND p.facility_id IS NOT NULL
  AND p.receipt_ts >= TIMESTAMP '${month_first} 00:00:00' AND p.receipt_ts < TIMESTAMP '${run_month_first} 00:00:00'
GROUP BY ALL
