WITH cur AS (
    SELECT relative_path, arg_max(size, registered_at) AS size FROM media_listing GROUP BY relative_path),
k AS (
    SELECT relative_path, size,
           CASE WHEN starts_with(relative_path, '_') THEN NULL
                ELSE regexp_extract(relative_path, '^[^_]+') END AS report_id,
           lower(regexp_extract(regexp_extract(relative_path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS ext
    FROM cur)
SELECT report_id,
       COALESCE(list_sort(list_distinct(list(relative_path) FILTER (WHERE ext IN ('jpg', 'jpeg', 'png')))), []) AS image_paths,
       COALESCE(list_sort(list_distinct(list(relative_path) FILTER (WHERE ext IN ('mp4', 'mov')))), []) AS video_paths,
       SUM(size) AS total_bytes
FROM k WHERE ext IN ('jpg', 'jpeg', 'png', 'mp4', 'mov') AND report_id IS NOT NULL
GROUP BY report_id
