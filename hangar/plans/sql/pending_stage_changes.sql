SELECT DISTINCT 'INSERT' AS action, relative_path, registered_at
FROM staged_files WHERE registered_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
