-- The directory's last page of five, sorted by email, then name, ignoring case; ties on id.
WITH names AS (
  SELECT g.user_id, array_to_string(list_sort(list_distinct(list(p.name))), ',') AS current_permissions
  FROM user_permissions g JOIN permissions p ON p.id = g.permission_id
  GROUP BY g.user_id
), listed AS (
  SELECT u.id, u.full_name, u.email, r.name AS role, count(*) OVER () AS total,
         row_number() OVER (ORDER BY lower(u.email) NULLS FIRST, lower(u.full_name) NULLS FIRST, u.id) - 1 AS position
  FROM portal_users u JOIN access_roles r ON r.id = u.role_id
)
SELECT l.id, l.full_name, l.email, l.role, n.current_permissions
FROM listed l LEFT JOIN names n ON n.user_id = l.id
WHERE l.position // 5 = (l.total - 1) // 5
