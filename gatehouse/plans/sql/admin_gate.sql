-- Administrative account requests: 401 unresolved actor, 403 not Admin, 200 otherwise.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY id) AS rn
  FROM portal_users WHERE role_id IN (SELECT id FROM access_roles)
), principals AS (
  SELECT lower(strip_accents(u.email)) AS email_key, u.id AS actor_id, r.name AS role
  FROM ranked u JOIN access_roles r ON r.id = u.role_id WHERE u.rn = 1
)
SELECT a.seq, a.action, p.actor_id,
       CASE WHEN p.actor_id IS NULL THEN 401 WHEN p.role <> 'Admin' THEN 403 ELSE 200 END AS code
FROM account_requests a
LEFT JOIN principals p ON p.email_key = lower(strip_accents(a.actor_email))
WHERE a.action IN ('approve', 'update', 'create', 'delete', 'promote')
