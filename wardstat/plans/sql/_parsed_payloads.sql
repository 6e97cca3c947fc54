-- Shared CTEs: payloads with their object test, result count and first result's fields.
p AS (
  SELECT payload_id, landed_ts, body,
         COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
  FROM user_payloads),
q AS (
  SELECT *, CASE WHEN is_object AND json_type(body, '$.results') = 'ARRAY'
                 THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS result_count,
         CASE WHEN is_object THEN json_extract(body, '$.results[0]') END AS u
  FROM p),
f AS (
  SELECT *, json_extract_string(u, '$.name.first') AS first_name, json_extract_string(u, '$.name.last') AS last_name,
         json_extract_string(u, '$.location.country') AS country,
         json_extract_string(u, '$.login.username') AS username,
         json_extract_string(u, '$.login.password') AS password, json_extract_string(u, '$.email') AS email
  FROM q)
