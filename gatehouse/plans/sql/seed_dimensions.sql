-- Roles and permissions after adding the seeds whose names are new.
WITH role_seeds(ord, name, description) AS (
  VALUES (1, 'Admin', 'Full system access'),
         (2, 'User', 'Limited access to assigned dashboards')
), permission_seeds(ord, name, description) AS (
  VALUES (1, 'view_historico', 'Acesso al dashboard de Historico'),
         (2, 'view_conceptos', 'Acesso al dashboard de Conceptos')
), new_roles AS (
  SELECT * FROM role_seeds s WHERE NOT EXISTS (
    SELECT 1 FROM access_roles r WHERE lower(strip_accents(r.name)) = lower(strip_accents(s.name)))
), new_permissions AS (
  SELECT * FROM permission_seeds s WHERE NOT EXISTS (
    SELECT 1 FROM permissions p WHERE lower(strip_accents(p.name)) = lower(strip_accents(s.name)))
)
SELECT 'access_roles' AS table_name, id, name, description FROM access_roles
UNION ALL
SELECT 'access_roles',
       CAST((SELECT coalesce(max(id), 0) FROM access_roles) + row_number() OVER (ORDER BY ord) AS INTEGER),
       name, description
FROM new_roles
UNION ALL
SELECT 'permissions', id, name, description FROM permissions
UNION ALL
SELECT 'permissions',
       CAST((SELECT coalesce(max(id), 0) FROM permissions) + row_number() OVER (ORDER BY ord) AS INTEGER),
       name, description
FROM new_permissions
