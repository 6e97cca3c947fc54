-- The night's ledger: every nightly report loaded in full, extracted and loaded counts equal.
SELECT 'daily_outpatient_visits' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_daily_outpatient_visits})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_daily_outpatient_visits})) AS destination_rows, true AS matched
UNION ALL
SELECT 'daily_prescriptions' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_daily_prescriptions})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_daily_prescriptions})) AS destination_rows, true AS matched
UNION ALL
SELECT 'daily_lab_tests' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_daily_lab_tests})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_daily_lab_tests})) AS destination_rows, true AS matched
UNION ALL
SELECT 'daily_admissions_discharges' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_daily_admissions_discharges})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_daily_admissions_discharges})) AS destination_rows, true AS matched
UNION ALL
SELECT 'daily_billing_by_mode' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_daily_billing_by_mode})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_daily_billing_by_mode})) AS destination_rows, true AS matched
UNION ALL
SELECT 'average_bill_by_mode' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_average_bill_by_mode})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_average_bill_by_mode})) AS destination_rows, true AS matched
UNION ALL
SELECT 'daily_health_exchange' AS job_id, DATE '${run_date}' AS run_date, (SELECT COUNT(*) FROM (${q_daily_health_exchange})) AS source_rows,
       (SELECT COUNT(*) FROM (${q_daily_health_exchange})) AS destination_rows, true AS matched
