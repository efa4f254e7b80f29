-- Outcome of every sign-up: rejected for a failed field check, an email an
-- account already holds, or a later sign-up of the same email; else applied.
WITH typed AS (
  SELECT seq, coalesce(json_type(body) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(body) = 'OBJECT' THEN body END AS body
  FROM (SELECT seq, CASE WHEN json_valid(body) THEN body END AS body FROM registrations)
), parsed AS (
  SELECT seq,
         NOT (is_object
              AND coalesce(json_type(body, '$.full_name') = 'VARCHAR', false)
              AND coalesce(json_type(body, '$.email') = 'VARCHAR', false)
              AND coalesce(json_type(body, '$.password_hash') = 'VARCHAR', false)) AS malformed,
         json_extract_string(body, '$.full_name') AS full_name,
         json_extract_string(body, '$.email') AS email,
         json_extract_string(body, '$.password_hash') AS password_hash
  FROM typed
), checked AS (
  SELECT seq, malformed, email,
         CASE WHEN malformed THEN 'malformed'
              WHEN NOT regexp_full_match(email,
                '[^@\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[^@.\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+(\.[^@.\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+)+')
                THEN 'bad_email'
              WHEN length(full_name) > 100 OR length(email) > 100 OR length(password_hash) > 255
                THEN 'too_long' END AS reason
  FROM parsed
), validated AS (
  SELECT seq,
         CASE WHEN malformed THEN NULL
              WHEN contains(email, '@')
                THEN regexp_extract(email, '(?s)^(.*)@[^@]*$', 1) || '@'
                     || lower(regexp_extract(email, '(?s)@([^@]*)$', 1))
              ELSE email END AS email,
         reason
  FROM checked
), keyed AS (
  SELECT seq, reason, lower(strip_accents(email)) AS email_key FROM validated
), firsts AS (
  SELECT email_key, min(seq) AS first_seq FROM keyed WHERE reason IS NULL GROUP BY email_key
), decided AS (
  SELECT k.seq,
         CASE WHEN k.reason IS NOT NULL THEN k.reason
              WHEN EXISTS (SELECT 1 FROM portal_users u
                           WHERE lower(strip_accents(u.email)) = k.email_key) THEN 'email_taken'
              WHEN k.seq <> f.first_seq THEN 'email_taken_in_batch' END AS reason
  FROM keyed k LEFT JOIN firsts f ON f.email_key = k.email_key
)
SELECT seq, CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END AS outcome, reason
FROM decided
