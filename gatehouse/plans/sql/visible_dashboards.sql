-- Catalogue dashboards each account with a known role may open: granted
-- view_<lower-cased name> exactly, or any dashboard for administrators.
WITH accounts AS (
  SELECT u.id AS user_id, r.name AS role FROM portal_users u JOIN access_roles r ON r.id = u.role_id
), catalogue AS (
  SELECT ord, dashboard, 'view_' || lower(dashboard) AS permission FROM dashboards
)
SELECT DISTINCT user_id, ord, dashboard FROM (
  SELECT g.user_id, c.ord, c.dashboard
  FROM user_permissions g
  JOIN permissions p ON p.id = g.permission_id
  JOIN catalogue c ON c.permission = p.name
  WHERE g.user_id IN (SELECT user_id FROM accounts)
  UNION ALL
  SELECT a.user_id, c.ord, c.dashboard FROM accounts a, catalogue c WHERE a.role = 'Admin'
)
