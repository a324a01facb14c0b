SELECT relative_path, arg_max(size, registered_at) AS size,
       arg_max(last_modified, registered_at) AS last_modified
FROM staged_files
WHERE registered_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2025-04-01 00:00:00+00')
GROUP BY relative_path
