-- Signed tokens with a usable exp, presented by requests after that exp.
WITH parsed AS (
  SELECT token, signature_ok, CASE WHEN json_valid(claims) THEN claims END AS claims FROM tokens
), presented AS (
  SELECT DISTINCT seq, ts,
         NULLIF(CASE WHEN starts_with(auth_header, 'Bearer ') THEN split_part(auth_header, ' ', 2)
                     ELSE query_token END, '') AS token
  FROM http_requests
), signed AS (
  SELECT token, json_type(claims, '$.exp') AS exp_type, json_extract_string(claims, '$.exp') AS exp_text
  FROM parsed
  WHERE signature_ok AND json_type(claims) = 'OBJECT'
), usable AS (
  SELECT token, CAST(exp_text AS DECIMAL(38, 0)) AS exp FROM signed
  WHERE exp_type IN ('BIGINT', 'UBIGINT', 'HUGEINT')
     OR (exp_type = 'VARCHAR' AND regexp_full_match(exp_text, '[0-9]+'))
)
SELECT u.token, CAST(u.exp AS BIGINT) AS exp, count(*) AS requests,
       CAST(max(floor(epoch(p.ts)) - u.exp) AS BIGINT) AS max_late_s
FROM presented p JOIN usable u ON p.token = u.token
WHERE floor(epoch(p.ts)) > u.exp
GROUP BY u.token, u.exp
