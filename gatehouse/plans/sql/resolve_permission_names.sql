-- Permission ids named by create/update requests whose body holds a list of
-- strings 'permissions'; names match ignoring accents and case.
WITH typed AS (
  SELECT seq, body
  FROM (SELECT seq, CASE WHEN json_valid(body) THEN body END AS body
        FROM account_requests WHERE action IN ('create', 'update'))
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.permissions') = 'ARRAY'
), lists AS (
  SELECT seq, json_extract(body, '$.permissions[*]') AS items FROM typed
), string_lists AS (
  SELECT seq, items FROM lists
  WHERE coalesce(list_bool_and(list_transform(items, lambda x: json_type(x) = 'VARCHAR')), true)
), names AS (
  SELECT seq, unnest(list_transform(items, lambda x: json_extract_string(x, '$'))) AS name
  FROM string_lists
)
SELECT DISTINCT n.seq, p.id AS permission_id
FROM names n JOIN permissions p ON lower(strip_accents(n.name)) = lower(strip_accents(p.name))
