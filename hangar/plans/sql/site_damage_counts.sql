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
        a AS (SELECT TRY_CAST(json_extract(body, '$.owner.site.location_id') AS BIGINT) AS location_id,
                     TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS reported_at,
                     json_extract_string(body, '$.severity') AS severity FROM ml)
        SELECT l.region, l.code, CAST(year(a.reported_at) AS INTEGER) AS year,
               'Q' || quarter(a.reported_at) AS quarter, a.severity, COUNT(*) AS reports
        FROM a LEFT JOIN locations l ON l.location_id = a.location_id
        GROUP BY 1, 2, 3, 4, 5
