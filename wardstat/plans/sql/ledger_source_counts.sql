-- Ledger rows: the latest export count per job and local run date.
WITH ${latest_counts}
SELECT job_id, run_date, source_rows, CAST(NULL AS BIGINT) AS destination_rows FROM src
