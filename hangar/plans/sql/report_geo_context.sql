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
        g AS (SELECT src_file, line_no, report_id,
                     TRY_CAST(json_extract(body, '$.owner.site.location_id') AS BIGINT) AS location_id,
                     json_extract_string(body, '$.owner.site.code') AS site_code
              FROM mk)
        SELECT g.src_file, g.line_no, g.report_id, g.location_id, l.code AS airport_code,
               trim(l.name) AS location_name, l.city, l.region, l.country,
               CASE WHEN g.site_code IS NULL OR l.code IS NULL THEN NULL ELSE g.site_code = l.code END AS site_matches
        FROM g LEFT JOIN locations l ON l.location_id = g.location_id
