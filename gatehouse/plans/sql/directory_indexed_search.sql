-- Directory rows in whose email, name and role both "admin" and "example" occur.
WITH names AS (
  SELECT g.user_id, array_to_string(list_sort(list_distinct(list(p.name))), ',') AS current_permissions
  FROM user_permissions g JOIN permissions p ON p.id = g.permission_id
  GROUP BY g.user_id
), listed AS (
  SELECT u.id, u.full_name, u.email, r.name AS role,
         lower(concat(u.email, '  ', u.full_name, '  ', r.name)) AS shown
  FROM portal_users u JOIN access_roles r ON r.id = u.role_id
)
SELECT l.id, l.full_name, l.email, l.role, n.current_permissions
FROM listed l LEFT JOIN names n ON n.user_id = l.id
WHERE contains(l.shown, 'admin') AND contains(l.shown, 'example')
