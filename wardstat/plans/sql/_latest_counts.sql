-- Shared CTEs: latest export and comparison counts per job and local run date.
runs AS (SELECT *, CAST(run_ts + INTERVAL '5 hours 30 minutes' AS DATE) AS run_date FROM task_runs),
src AS (
  SELECT job_id, run_date, source_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, run_date ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM runs WHERE task_id = 'export_data' AND source_rows IS NOT NULL) WHERE rn = 1),
dst AS (
  SELECT job_id, run_date, destination_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, run_date ORDER BY run_ts DESC, run_id DESC) AS rn
    FROM runs WHERE task_id = 'compare_counts' AND destination_rows IS NOT NULL) WHERE rn = 1)
