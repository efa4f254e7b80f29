-- The 20 tokens presented by the most distinct requests.
WITH presented AS (
  SELECT DISTINCT seq,
         NULLIF(CASE WHEN starts_with(auth_header, 'Bearer ') THEN split_part(auth_header, ' ', 2)
                     ELSE query_token END, '') AS token
  FROM http_requests
), counted AS (
  SELECT token, count(*) AS requests FROM presented WHERE token IS NOT NULL GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, token) AS INTEGER) AS rank, token, requests
FROM counted
ORDER BY requests DESC, token
LIMIT 20
