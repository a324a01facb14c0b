WITH pdf AS (
    SELECT relative_path, 'pdf' AS stage, arg_max(size, registered_at) AS size
    FROM staged_files WHERE removed_at IS NULL GROUP BY relative_path),
med AS (
    SELECT relative_path, 'media' AS stage, arg_max(size, registered_at) AS size
    FROM media_listing GROUP BY relative_path),
a AS (SELECT * FROM pdf UNION ALL SELECT * FROM med),
k AS (
    SELECT stage, size,
           CASE WHEN ext IN ('jpg', 'jpeg', 'png') THEN 'image'
                WHEN ext IN ('mp4', 'mov') THEN 'video'
                WHEN ext = 'pdf' THEN 'pdf' ELSE 'other' END AS kind
    FROM (SELECT stage, size,
                 lower(regexp_extract(regexp_extract(relative_path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS ext
          FROM a))
SELECT stage, kind, COUNT(*) AS files, SUM(size) AS bytes, MAX(size) AS largest
FROM k GROUP BY stage, kind
