-- Total, distinct (NULL equal to NULL) and repeated rows of every source table.
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows FROM (
SELECT 'facilities' AS table_name, (SELECT COUNT(*) FROM facilities) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM facilities)) AS distinct_rows
UNION ALL
SELECT 'lab_tests' AS table_name, (SELECT COUNT(*) FROM lab_tests) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lab_tests)) AS distinct_rows
UNION ALL
SELECT 'payment_modes' AS table_name, (SELECT COUNT(*) FROM payment_modes) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payment_modes)) AS distinct_rows
UNION ALL
SELECT 'episodes' AS table_name, (SELECT COUNT(*) FROM episodes) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM episodes)) AS distinct_rows
UNION ALL
SELECT 'prescriptions' AS table_name, (SELECT COUNT(*) FROM prescriptions) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM prescriptions)) AS distinct_rows
UNION ALL
SELECT 'lab_requisitions' AS table_name, (SELECT COUNT(*) FROM lab_requisitions) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lab_requisitions)) AS distinct_rows
UNION ALL
SELECT 'admissions' AS table_name, (SELECT COUNT(*) FROM admissions) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM admissions)) AS distinct_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT COUNT(*) FROM payments) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows
UNION ALL
SELECT 'care_context_log' AS table_name, (SELECT COUNT(*) FROM care_context_log) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM care_context_log)) AS distinct_rows
UNION ALL
SELECT 'profile_share_log' AS table_name, (SELECT COUNT(*) FROM profile_share_log) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM profile_share_log)) AS distinct_rows
UNION ALL
SELECT 'user_payloads' AS table_name, (SELECT COUNT(*) FROM user_payloads) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM user_payloads)) AS distinct_rows
UNION ALL
SELECT 'task_runs' AS table_name, (SELECT COUNT(*) FROM task_runs) AS total_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM task_runs)) AS distinct_rows
)
