WITH
    md AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_report_json),
    mv AS (SELECT src_file, line_no, loaded_at, body,
                  upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
                  TRY_CAST(json_extract(body, '$.version') AS INTEGER) AS version
           FROM md WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
    mk AS (SELECT * FROM mv WHERE report_id IS NOT NULL AND report_id <> ''),
    ml AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id
                   ORDER BY version DESC NULLS LAST, loaded_at DESC, src_file DESC, line_no DESC) AS rn
                   FROM mk) WHERE rn = 1),
        cur AS (SELECT relative_path, arg_max(size, registered_at) AS size FROM media_listing GROUP BY relative_path),
        k AS (SELECT relative_path, size,
                     CASE WHEN starts_with(relative_path, '_') THEN NULL
                          ELSE regexp_extract(relative_path, '^[^_]+') END AS report_id,
                     lower(regexp_extract(regexp_extract(relative_path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS ext
              FROM cur)
        SELECT relative_path, report_id,
               CASE WHEN report_id IS NULL THEN 'no_report_id' ELSE 'unknown_report' END AS reason, size
        FROM k
        WHERE ext IN ('jpg', 'jpeg', 'png', 'mp4', 'mov')
          AND (report_id IS NULL OR report_id NOT IN (SELECT report_id FROM ml))
