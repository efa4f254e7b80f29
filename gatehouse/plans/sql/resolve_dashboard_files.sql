-- Each requested dashboard name (percent-decoded) with the entry file served.
WITH names AS (
  SELECT DISTINCT coalesce(try(url_decode(replace(substr(path, 21), '+', '%2B'))), substr(path, 21))
         AS dashboard
  FROM http_requests
  WHERE starts_with(path, '/api/dashboard/view/')
), best AS (
  SELECT dashboard,
         min(CASE file_name WHEN 'dashboard_standalone.html' THEN 1
                            WHEN 'index.html' THEN 2
                            WHEN 'dashboard.html' THEN 3 END) AS priority
  FROM dashboard_files
  WHERE file_name IN ('dashboard_standalone.html', 'index.html', 'dashboard.html')
  GROUP BY dashboard
)
SELECT n.dashboard,
       CASE b.priority WHEN 1 THEN 'dashboard_standalone.html'
                       WHEN 2 THEN 'index.html'
                       WHEN 3 THEN 'dashboard.html' END AS file_name,
       b.priority IS NOT NULL AS found
FROM names n LEFT JOIN best b ON n.dashboard = b.dashboard
