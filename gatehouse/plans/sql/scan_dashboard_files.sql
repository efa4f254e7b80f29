-- Recognised entry files per dashboard folder and the order they are tried in.
SELECT DISTINCT dashboard, file_name,
       CAST(CASE file_name WHEN 'dashboard_standalone.html' THEN 1
                           WHEN 'index.html' THEN 2
                           WHEN 'dashboard.html' THEN 3 END AS INTEGER) AS priority
FROM dashboard_files
WHERE file_name IN ('dashboard_standalone.html', 'index.html', 'dashboard.html')
