-- Each UTC run time seen in Asia/Kolkata (+05:30) as ISO 8601 text, and its local date.
SELECT run_id, run_ts,
       strftime(run_ts + INTERVAL '5 hours 30 minutes', '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN microsecond(run_ts) % 1000000 <> 0
                 THEN '.' || lpad(CAST(microsecond(run_ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+05:30' AS run_local,
       CAST(run_ts + INTERVAL '5 hours 30 minutes' AS DATE) AS run_local_date
FROM task_runs
