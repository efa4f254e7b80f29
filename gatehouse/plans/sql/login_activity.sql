-- Per account someone tried to sign in as: attempts by outcome, last success.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY id) AS rn
  FROM portal_users
), accounts AS (
  SELECT lower(strip_accents(email)) AS email_key, id AS user_id, status FROM ranked WHERE rn = 1
), attempts AS (
  SELECT DISTINCT seq, ts, username, password_ok FROM login_attempts
), joined AS (
  SELECT a.user_id, t.ts, coalesce(t.password_ok, false) AS verified,
         coalesce(a.status = 'active', false) AS active
  FROM attempts t JOIN accounts a ON a.email_key = lower(strip_accents(t.username))
)
SELECT user_id, count(*) AS attempts,
       count(*) FILTER (WHERE verified AND active) AS succeeded,
       count(*) FILTER (WHERE NOT verified) AS wrong_password,
       count(*) FILTER (WHERE verified AND NOT active) AS refused_status,
       max(CASE WHEN verified AND active THEN ts END) AS last_success
FROM joined
GROUP BY user_id
