WITH m AS (SELECT DISTINCT * FROM media_listing)
SELECT relative_path, COUNT(DISTINCT (etag, registered_at)) AS versions,
       MIN(registered_at) AS first_registered, MAX(registered_at) AS last_registered,
       arg_max(size, registered_at) - arg_min(size, registered_at) AS size_change
FROM m GROUP BY relative_path HAVING COUNT(DISTINCT etag) >= 2
