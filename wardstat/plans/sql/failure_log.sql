-- One row per failed attempt: the error text, else a mismatch note.
SELECT run_id, job_id, task_id, run_ts, COALESCE(error, 'Row count mismatch detected.') AS message, facility_name,
       retries AS retry_count
FROM task_runs
WHERE error IS NOT NULL OR COALESCE(source_rows <> destination_rows, false)
