-- Per job: attempts, errors, mismatches, last run and last problem.
SELECT job_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE error IS NOT NULL) AS errors,
       COUNT(*) FILTER (WHERE source_rows <> destination_rows) AS mismatches, max(run_ts) AS last_run_ts,
       max(run_ts) FILTER (WHERE error IS NOT NULL OR source_rows <> destination_rows) AS last_problem_ts
FROM task_runs GROUP BY job_id
