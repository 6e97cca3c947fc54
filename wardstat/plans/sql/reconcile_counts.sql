-- Source beside destination count per key of either side, matched when both equal.
WITH ${latest_counts}
SELECT COALESCE(src.job_id, dst.job_id) AS job_id, COALESCE(src.run_date, dst.run_date) AS run_date,
       source_rows, destination_rows, COALESCE(source_rows = destination_rows, false) AS matched
FROM src FULL JOIN dst ON src.job_id = dst.job_id AND src.run_date = dst.run_date
