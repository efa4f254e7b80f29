-- Granted permission names per account, each pair once.
SELECT DISTINCT g.user_id, p.name AS permission
FROM user_permissions g JOIN permissions p ON p.id = g.permission_id
