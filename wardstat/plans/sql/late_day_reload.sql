-- Report rows per reloaded day: days with qualifying rows recorded after their night's run.
WITH late AS (${q_late_rows_missed}),
visits AS (${q_outpatient_visits_backfill}),
rx AS (${q_prescriptions_backfill}),
billing AS (${q_billing_by_mode_backfill}),
average AS (${q_average_bill_by_mode_backfill}),
days AS (SELECT DISTINCT source_table, report_date FROM late)
SELECT 'daily_outpatient_visits' AS job_id, d.report_date, COUNT(v.facility_id) AS source_rows,
       COUNT(v.facility_id) AS destination_rows
FROM days d LEFT JOIN visits v ON v.report_date = d.report_date WHERE d.source_table = 'episodes' GROUP BY ALL
UNION ALL
SELECT 'daily_prescriptions', d.report_date, COUNT(x.facility_id), COUNT(x.facility_id)
FROM days d LEFT JOIN rx x ON x.report_date = d.report_date WHERE d.source_table = 'prescriptions' GROUP BY ALL
UNION ALL
SELECT 'daily_billing_by_mode', d.report_date, COUNT(b.facility_id), COUNT(b.facility_id)
FROM days d LEFT JOIN billing b ON b.report_date = d.report_date WHERE d.source_table = 'payments' GROUP BY ALL
UNION ALL
SELECT 'average_bill_by_mode', d.report_date, COUNT(a.facility_id), COUNT(a.facility_id)
FROM days d LEFT JOIN average a ON a.report_date = d.report_date WHERE d.source_table = 'payments' GROUP BY ALL
