-- Yesterday's linked records beside issued tokens per stored facility code, both present.
WITH ${exchange_sides}
SELECT report_date, facility_code, record_count, token_count FROM rec JOIN tok USING (report_date, facility_code)
