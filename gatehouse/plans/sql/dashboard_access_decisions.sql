-- Every dashboard request with the service's answer: 401 no valid token or
-- account, 403 not entitled, 404 no entry file, else 200 with the file.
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
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY id) AS rn
  FROM portal_users WHERE role_id IN (SELECT id FROM access_roles)
), principals AS (
  SELECT lower(strip_accents(u.email)) AS email_key, u.id AS user_id, r.name AS role,
         u.must_change_password
  FROM ranked u JOIN access_roles r ON r.id = u.role_id WHERE u.rn = 1
), permission_keys AS (
  SELECT DISTINCT g.user_id, lower(strip_accents(p.name)) AS permission_key
  FROM user_permissions g JOIN permissions p ON p.id = g.permission_id
), views AS (
  SELECT DISTINCT seq,
         coalesce(try(url_decode(replace(substr(path, 21), '+', '%2B'))), substr(path, 21)) AS dashboard
  FROM http_requests WHERE starts_with(path, '/api/dashboard/view/')
), served AS (
  SELECT dashboard,
         CASE min(CASE file_name WHEN 'dashboard_standalone.html' THEN 1
                                 WHEN 'index.html' THEN 2
                                 WHEN 'dashboard.html' THEN 3 END)
              WHEN 1 THEN 'dashboard_standalone.html' WHEN 2 THEN 'index.html'
              WHEN 3 THEN 'dashboard.html' END AS file_name
  FROM dashboard_files
  WHERE file_name IN ('dashboard_standalone.html', 'index.html', 'dashboard.html')
  GROUP BY dashboard
), decided AS (
  SELECT v.seq, v.dashboard, p.user_id,
         CASE WHEN p.user_id IS NULL THEN 401
              WHEN p.role = 'Admin' OR EXISTS (
                SELECT 1 FROM permission_keys k
                WHERE k.user_id = p.user_id
                  AND k.permission_key = lower(strip_accents('view_' || lower(v.dashboard))))
                THEN 200
              ELSE 403 END AS code
  FROM views v
  JOIN verdicts c ON c.seq = v.seq
  LEFT JOIN principals p
    ON p.email_key = lower(strip_accents(CASE WHEN c.verdict = 'ok' THEN c.sub END))
)
SELECT d.seq, d.dashboard, d.user_id,
       CASE WHEN d.code = 200 AND s.file_name IS NULL THEN 404 ELSE d.code END AS code,
       CASE WHEN d.code = 200 THEN s.file_name END AS file_name
FROM decided d LEFT JOIN served s ON s.dashboard = d.dashboard
