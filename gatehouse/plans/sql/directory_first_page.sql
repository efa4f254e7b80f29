-- First five directory rows sorted by email, then name, ignoring case; ties on id.
WITH names AS (
  SELECT g.user_id, array_to_string(list_sort(list_distinct(list(p.name))), ',') AS current_permissions
  FROM user_permissions g JOIN permissions p ON p.id = g.permission_id
  GROUP BY g.user_id
)
SELECT u.id, u.full_name, u.email, r.name AS role, n.current_permissions
FROM portal_users u
JOIN access_roles r ON r.id = u.role_id
LEFT JOIN names n ON n.user_id = u.id
ORDER BY lower(u.email) ASC NULLS FIRST, lower(u.full_name) ASC NULLS FIRST, u.id
LIMIT 5
