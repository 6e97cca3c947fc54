-- First user of each loadable payload, without the password.
WITH ${parsed_payloads}
SELECT payload_id, first_name, last_name, country, username, email, TIMESTAMP '${loaded_at}' AS loaded_at
FROM f
WHERE is_object AND COALESCE(result_count, 0) > 0 AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND country IS NOT NULL AND username IS NOT NULL AND email IS NOT NULL
