SELECT relative_path,
       CASE WHEN starts_with(relative_path, '_') THEN NULL
            ELSE regexp_extract(relative_path, '^[^_]+') END AS report_id
FROM (SELECT DISTINCT relative_path FROM staged_files)
