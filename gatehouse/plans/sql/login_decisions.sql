-- Sign-in outcome per attempt: 401 unknown user or password not verified,
-- 403 account not active, else 200 with the stored email and expiry.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY id) AS rn
  FROM portal_users
), accounts AS (
  SELECT lower(strip_accents(email)) AS email_key, email, status FROM ranked WHERE rn = 1
), attempts AS (
  SELECT DISTINCT seq, ts, username, password_ok FROM login_attempts
), decided AS (
  SELECT a.seq, a.ts, u.email, u.status,
         CASE WHEN u.email IS NULL OR NOT coalesce(a.password_ok, false) THEN 401
              WHEN u.status IS NULL OR u.status <> 'active' THEN 403
              ELSE 200 END AS code
  FROM attempts a LEFT JOIN accounts u ON u.email_key = lower(strip_accents(a.username))
)
SELECT seq, code,
       CASE WHEN code = 403 THEN status END AS status,
       CASE WHEN code = 200 THEN email END AS sub,
       CASE WHEN code = 200 THEN CAST(floor(epoch(ts)) AS BIGINT) + 28800 END AS exp
FROM decided
