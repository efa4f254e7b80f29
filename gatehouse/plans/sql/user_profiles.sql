-- Profile of every account with a known role; permissions sorted, [] when none.
WITH names AS (
  SELECT g.user_id, list_sort(list_distinct(list(p.name))) AS permissions
  FROM user_permissions g JOIN permissions p ON p.id = g.permission_id
  GROUP BY g.user_id
)
SELECT u.id, u.full_name, u.email, u.role_id, u.status, u.must_change_password, u.created_at,
       r.name AS role, coalesce(n.permissions, CAST([] AS VARCHAR[])) AS permissions
FROM portal_users u
JOIN access_roles r ON r.id = u.role_id
LEFT JOIN names n ON n.user_id = u.id
