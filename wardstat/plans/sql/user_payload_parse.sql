-- Per landed payload: JSON object or not, and the number of results.
WITH ${parsed_payloads}
SELECT payload_id, landed_ts, is_object, result_count FROM q
