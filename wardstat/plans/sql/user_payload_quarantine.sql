-- Payload rows the ingest rejects, with the first reason that applies.
WITH ${parsed_payloads}
SELECT payload_id, landed_ts,
       CASE WHEN NOT is_object THEN 'unparsable'
            WHEN COALESCE(result_count, 0) = 0 THEN 'no_result'
            ELSE 'missing_field' END AS reason
FROM f
WHERE NOT (is_object AND COALESCE(result_count, 0) > 0 AND first_name IS NOT NULL AND last_name IS NOT NULL
           AND country IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL)
