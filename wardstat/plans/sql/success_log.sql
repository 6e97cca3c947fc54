-- One message per attempt with no error and no count mismatch.
SELECT run_id, job_id, task_id, run_ts,
       'Task ' || task_id || ' in DAG ' || job_id || ' succeeded on ' || strftime(run_ts, '%Y-%m-%dT%H:%M:%S.%f')
         || '+00:00.' AS message, facility_name
FROM task_runs
WHERE error IS NULL AND NOT COALESCE(source_rows <> destination_rows, false)
