-- Yesterday's linked records and tokens per facility code, either side present, zero on the other.
WITH ${exchange_sides}
SELECT COALESCE(rec.report_date, tok.report_date) AS report_date,
       COALESCE(rec.facility_code, tok.facility_code) AS facility_code,
       COALESCE(record_count, 0) AS record_count, COALESCE(token_count, 0) AS token_count
FROM rec FULL JOIN tok ON rec.report_date = tok.report_date AND rec.facility_code = tok.facility_code
