-- Linked records beside tokens for every day and facility code, both present.
WITH ${exchange_sides}
SELECT report_date, facility_code, record_count, token_count FROM rec JOIN tok USING (report_date, facility_code)
