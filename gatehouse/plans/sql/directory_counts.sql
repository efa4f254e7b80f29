-- "Rows first_row to last_row of matched (filtered from total)" for page 1 of 5.
WITH listed AS (
  SELECT u.id FROM portal_users u JOIN access_roles r ON r.id = u.role_id
)
SELECT count(*) AS total, count(*) AS matched,
       CASE WHEN count(*) >= 1 THEN 1 ELSE 0 END::BIGINT AS first_row,
       CASE WHEN count(*) >= 1 THEN least(count(*), 5) ELSE 0 END::BIGINT AS last_row,
       CAST(ceil(count(*) / 5.0) AS BIGINT) AS pages
FROM listed
