-- Bearer token of every distinct request: the second space-separated piece of
-- a header starting with 'Bearer ', else the query token; empty means NULL.
SELECT DISTINCT seq,
       NULLIF(CASE WHEN starts_with(auth_header, 'Bearer ') THEN split_part(auth_header, ' ', 2)
                   ELSE query_token END, '') AS token
FROM http_requests
