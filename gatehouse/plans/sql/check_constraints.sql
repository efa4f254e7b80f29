-- Rows breaking a rule of the stored schema: (table_name, rule, key).
WITH dims AS (
  SELECT 'access_roles' AS table_name, id, name, description FROM access_roles
  UNION ALL
  SELECT 'permissions', id, name, description FROM permissions
), grants AS (
  SELECT user_id, permission_id,
         coalesce(CAST(user_id AS VARCHAR), '') || ':' || coalesce(CAST(permission_id AS VARCHAR), '') AS pair_key
  FROM user_permissions
)
SELECT table_name, 'primary_key' AS rule, CAST(id AS VARCHAR) AS key
FROM dims WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
UNION ALL
SELECT table_name, 'unique_name', lower(strip_accents(name))
FROM dims WHERE name IS NOT NULL GROUP BY table_name, lower(strip_accents(name)) HAVING count(*) > 1
UNION ALL
SELECT table_name, 'id_required', name FROM dims WHERE id IS NULL
UNION ALL
SELECT table_name, 'name_required', CAST(id AS VARCHAR) FROM dims WHERE name IS NULL
UNION ALL
SELECT table_name, 'name_length', CAST(id AS VARCHAR) FROM dims WHERE length(name) > 50
UNION ALL
SELECT table_name, 'description_length', CAST(id AS VARCHAR) FROM dims WHERE length(description) > 255
UNION ALL
SELECT 'portal_users', 'primary_key', CAST(id AS VARCHAR)
FROM portal_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'portal_users', 'unique_email', lower(strip_accents(email))
FROM portal_users WHERE email IS NOT NULL GROUP BY lower(strip_accents(email)) HAVING count(*) > 1
UNION ALL
SELECT 'portal_users', 'id_required', email FROM portal_users WHERE id IS NULL
UNION ALL
SELECT 'portal_users', 'full_name_required', CAST(id AS VARCHAR) FROM portal_users WHERE full_name IS NULL
UNION ALL
SELECT 'portal_users', 'email_required', CAST(id AS VARCHAR) FROM portal_users WHERE email IS NULL
UNION ALL
SELECT 'portal_users', 'password_hash_required', CAST(id AS VARCHAR) FROM portal_users WHERE password_hash IS NULL
UNION ALL
SELECT 'portal_users', 'full_name_length', CAST(id AS VARCHAR) FROM portal_users WHERE length(full_name) > 100
UNION ALL
SELECT 'portal_users', 'email_length', CAST(id AS VARCHAR) FROM portal_users WHERE length(email) > 100
UNION ALL
SELECT 'portal_users', 'password_hash_length', CAST(id AS VARCHAR) FROM portal_users WHERE length(password_hash) > 255
UNION ALL
SELECT 'portal_users', 'status_domain', CAST(id AS VARCHAR)
FROM portal_users WHERE status IS NULL OR status NOT IN ('pending', 'active', 'rejected')
UNION ALL
SELECT 'portal_users', 'role_foreign_key', CAST(id AS VARCHAR)
FROM portal_users u WHERE role_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM access_roles r WHERE r.id = u.role_id)
UNION ALL
SELECT 'user_permissions', 'primary_key', pair_key FROM grants
WHERE user_id IS NOT NULL AND permission_id IS NOT NULL GROUP BY pair_key HAVING count(*) > 1
UNION ALL
SELECT 'user_permissions', 'key_required', pair_key FROM grants WHERE user_id IS NULL OR permission_id IS NULL
UNION ALL
SELECT 'user_permissions', 'user_foreign_key', pair_key
FROM grants g WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM portal_users u WHERE u.id = g.user_id)
UNION ALL
SELECT 'user_permissions', 'permission_foreign_key', pair_key
FROM grants g WHERE permission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM permissions p WHERE p.id = g.permission_id)
