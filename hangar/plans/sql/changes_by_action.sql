WITH v AS (SELECT DISTINCT ON (relative_path, registered_at) * FROM staged_files),
t AS (SELECT range AS refreshed_at, row_number() OVER (ORDER BY range) AS k
      FROM range(TIMESTAMPTZ '2025-01-07 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:01+00',
                 INTERVAL 1 DAY)),
l AS (SELECT t.k, v.relative_path, arg_max(v.size, v.registered_at) AS size,
             arg_max(v.last_modified, v.registered_at) AS last_modified
      FROM t JOIN v ON v.registered_at <= t.refreshed_at
                   AND (v.removed_at IS NULL OR v.removed_at > t.refreshed_at)
      GROUP BY 1, 2),
c AS (
    SELECT 'INSERT' AS action FROM l n LEFT JOIN l p ON p.k = n.k - 1 AND p.relative_path = n.relative_path
    WHERE p.relative_path IS NULL OR p.size IS DISTINCT FROM n.size
       OR p.last_modified IS DISTINCT FROM n.last_modified
    UNION ALL
    SELECT 'DELETE' FROM l p JOIN t ON t.k = p.k + 1
    LEFT JOIN l n ON n.k = t.k AND n.relative_path = p.relative_path
    WHERE n.relative_path IS NULL OR p.size IS DISTINCT FROM n.size
       OR p.last_modified IS DISTINCT FROM n.last_modified)
SELECT action, COUNT(*) AS file_count FROM c GROUP BY action
