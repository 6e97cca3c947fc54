-- Daily billing by mode name for every day of the data's range.
SELECT CAST(p.receipt_ts AS DATE) AS report_date, p.facility_id, m.mode_name,
       CAST(SUM(p.amount) AS DECIMAL(28,2)) AS total_amount
FROM payments p JOIN payment_modes m ON p.mode_id = m.mode_id AND m.is_valid = 1
WHERE p.is_valid = 1 AND p.payment_status = 1 AND p.facility_id IS NOT NULL
GROUP BY ALL
