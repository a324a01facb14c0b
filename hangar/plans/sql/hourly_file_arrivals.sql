WITH v AS (
    SELECT 'pdf' AS stage, size, last_modified, registered_at
    FROM (SELECT DISTINCT ON (relative_path, registered_at) * FROM staged_files)
    UNION ALL
    SELECT 'media', size, last_modified, registered_at
    FROM (SELECT DISTINCT ON (relative_path, registered_at) * FROM media_listing))
SELECT stage, date_trunc('hour', registered_at) AS hour, COUNT(*) AS files, SUM(size) AS bytes,
       SUM(CASE WHEN registered_at > last_modified + INTERVAL 7 DAYS THEN 1 ELSE 0 END) AS late_files
FROM v GROUP BY 1, 2
