-- Ledger rows with the latest comparison count filled in; no new keys.
WITH ${latest_counts}
SELECT src.job_id, src.run_date, src.source_rows, dst.destination_rows
FROM src LEFT JOIN dst ON src.job_id = dst.job_id AND src.run_date = dst.run_date
