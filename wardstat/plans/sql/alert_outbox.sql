-- One alert per failed attempt, with subject and HTML body.
SELECT run_id, job_id, task_id, run_ts, 'Alert: Task Failure or Row Mismatch in ' || job_id AS subject,
       '<h3>Task Failure or Row Mismatch</h3>' || chr(10)
       || '<p>Task: ' || replace(replace(replace(task_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '<br>' || chr(10)
       || 'DAG: ' || replace(replace(replace(job_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '<br>' || chr(10)
       || 'Run time: ' || strftime(run_ts, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00<br>' || chr(10)
       || 'Retries: ' || CAST(retries AS VARCHAR) || '<br>' || chr(10)
       || 'Retry delay: ' || CAST(retry_delay_s AS VARCHAR) || ' seconds<br>' || chr(10)
       || 'Error: ' || replace(replace(replace(COALESCE(error, 'Row count mismatch detected.'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '<br>' || chr(10)
       || CASE WHEN source_rows IS NOT NULL AND destination_rows IS NOT NULL
               THEN 'Source rows: ' || CAST(source_rows AS VARCHAR) || '<br>' || chr(10)
                    || 'Destination rows: ' || CAST(destination_rows AS VARCHAR) || '<br>' || chr(10)
               ELSE '' END
       || '</p>' AS html_body
FROM task_runs
WHERE error IS NOT NULL OR COALESCE(source_rows <> destination_rows, false)
