-- Valid episodes with a patient per facility and day over all history, stamped with the load time.
SELECT CAST(entry_ts AS DATE) AS report_date, facility_id, COUNT(patient_id) AS visit_count,
       TIMESTAMP '${loaded_at}' AS loaded_at
FROM episodes WHERE is_valid = 1 AND facility_id IS NOT NULL
GROUP BY ALL
