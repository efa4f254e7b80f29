-- Per table and UTC day: distinct requests kept and repeated deliveries dropped.
WITH placed AS (
  SELECT 'login_attempts' AS table_name, seq, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM login_attempts WHERE seq IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT 'http_requests', seq, CAST(timezone('UTC', ts) AS DATE)
  FROM http_requests WHERE seq IS NOT NULL AND ts IS NOT NULL
)
SELECT table_name, day, count(DISTINCT seq) AS kept, count(*) - count(DISTINCT seq) AS repeats
FROM placed
GROUP BY table_name, day
