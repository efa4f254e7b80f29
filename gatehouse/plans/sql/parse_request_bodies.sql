-- Sign-up bodies as typed records; malformed unless exactly one JSON object
-- holding full_name, email and password_hash as JSON strings.
WITH typed AS (
  SELECT seq, ts, coalesce(json_type(body) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body
  FROM (SELECT seq, ts, CASE WHEN json_valid(body) THEN body END AS body FROM registrations)
), fields AS (
  SELECT seq, ts, is_object
           AND coalesce(json_type(body, '$.full_name') = 'VARCHAR', false)
           AND coalesce(json_type(body, '$.email') = 'VARCHAR', false)
           AND coalesce(json_type(body, '$.password_hash') = 'VARCHAR', false) AS well_formed,
         body
  FROM typed
)
SELECT seq, ts,
       CASE WHEN well_formed THEN json_extract_string(body, '$.full_name') END AS full_name,
       CASE WHEN well_formed THEN json_extract_string(body, '$.email') END AS email,
       CASE WHEN well_formed THEN json_extract_string(body, '$.password_hash') END AS password_hash,
       NOT well_formed AS malformed
FROM fields
