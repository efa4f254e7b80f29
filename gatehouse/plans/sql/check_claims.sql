-- Verdict on each distinct request's token, first match wins:
-- missing, invalid, no_subject, ok.
WITH presented AS (
  SELECT DISTINCT seq, ts,
         NULLIF(CASE WHEN starts_with(auth_header, 'Bearer ') THEN split_part(auth_header, ' ', 2)
                     ELSE query_token END, '') AS token
  FROM http_requests
), typed AS (
  SELECT token, coalesce(signature_ok, false) AS signed,
         CASE WHEN json_valid(claims) THEN claims END AS claims
  FROM tokens
), objects AS (
  SELECT token, signed, coalesce(json_type(claims) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(claims) = 'OBJECT' THEN claims END AS claims
  FROM typed
), fields AS (
  SELECT token, signed, is_object,
         json_type(claims, '$.sub') AS sub_type,
         json_extract_string(claims, '$.sub') AS sub_text,
         json_type(claims, '$.exp') AS exp_type,
         json_extract_string(claims, '$.exp') AS exp_text
  FROM objects
), claims AS (
  SELECT token,
         signed AND is_object
           AND (sub_type IS NULL OR sub_type = 'VARCHAR')
           AND (exp_type IS NULL OR exp_type IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                OR (exp_type = 'VARCHAR' AND regexp_full_match(exp_text, '[0-9]+'))) AS trusted,
         CASE WHEN sub_type = 'VARCHAR' THEN sub_text END AS sub,
         CASE WHEN exp_type IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   OR (exp_type = 'VARCHAR' AND regexp_full_match(exp_text, '[0-9]+'))
              THEN CAST(exp_text AS DECIMAL(38, 0)) END AS exp
  FROM fields
), verdicts AS (
  SELECT p.seq, c.sub,
         CASE WHEN p.token IS NULL THEN 'missing'
              WHEN NOT coalesce(c.trusted, false)
                   OR coalesce(c.exp < floor(epoch(p.ts)), false) THEN 'invalid'
              WHEN c.sub IS NULL OR c.sub = '' THEN 'no_subject'
              ELSE 'ok' END AS verdict
  FROM presented p LEFT JOIN claims c ON p.token = c.token
)
SELECT seq, CASE WHEN verdict = 'ok' THEN sub END AS sub, verdict FROM verdicts
