-- Six activity measures per facility and day over all history.
WITH ${activity_rows}
SELECT facility_id, d AS activity_date, SUM(v) AS visit_count, SUM(rx) AS prescription_count,
       SUM(lab) AS lab_test_count, SUM(adm) AS admission_count, SUM(dis) AS discharge_count,
       CAST(COALESCE(SUM(amt), 0) AS DECIMAL(28,2)) AS receipt_total
FROM rows GROUP BY ALL
