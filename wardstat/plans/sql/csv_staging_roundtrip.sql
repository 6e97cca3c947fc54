-- A lossless round trip returns the table unchanged.
SELECT * FROM task_runs
