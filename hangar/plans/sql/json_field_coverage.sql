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
    c AS (SELECT 'report_id' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.report_id')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.report_id')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.report_id')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.report_id')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'version' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.version')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.version')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.version')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.version')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'reported_at' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.reported_at')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.reported_at')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.reported_at')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.reported_at')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'status' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.status')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.status')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.status')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.status')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'severity' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.severity')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.severity')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.severity')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.severity')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'aircraft.tail_num' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.aircraft.tail_num')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.aircraft.tail_num')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.aircraft.tail_num')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.aircraft.tail_num')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'owner.name' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.name')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.owner.name')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.name')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.owner.name')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'owner.site.location_id' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.site.location_id')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.owner.site.location_id')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.site.location_id')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.owner.site.location_id')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'owner.site.geo' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.site.geo')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.owner.site.geo')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.site.geo')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.owner.site.geo')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'owner.site.geo.point.lat' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.site.geo.point.lat')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.owner.site.geo.point.lat')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.owner.site.geo.point.lat')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.owner.site.geo.point.lat')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'findings' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.findings')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.findings')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.findings')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.findings')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'tags' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.tags')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.tags')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.tags')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.tags')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'media' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.media')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.media')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.media')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.media')) = 0) AS empty,
                   COUNT(*) AS n FROM mk UNION ALL SELECT 'narrative' AS path,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.narrative')) IS NOT NULL
                                      AND json_type(json_extract(body, '$.narrative')) <> 'NULL') AS present,
                   COUNT(*) FILTER (WHERE json_type(json_extract(body, '$.narrative')) = 'ARRAY'
                                      AND json_array_length(json_extract(body, '$.narrative')) = 0) AS empty,
                   COUNT(*) AS n FROM mk)
        SELECT path, present, empty, present / n AS share FROM c
