-- Per UTC hour: distinct requests, distinct presented tokens, distinct
-- dashboard requests.
WITH presented AS (
  SELECT DISTINCT seq, ts, path,
         NULLIF(CASE WHEN starts_with(auth_header, 'Bearer ') THEN split_part(auth_header, ' ', 2)
                     ELSE query_token END, '') AS token
  FROM http_requests
)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       count(DISTINCT seq) AS requests,
       count(DISTINCT token) AS tokens,
       count(DISTINCT CASE WHEN starts_with(path, '/api/dashboard/view/') THEN seq END)
         AS dashboard_requests
FROM presented
GROUP BY 1
