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
    mf AS (SELECT src_file, line_no, report_id, body,
                  unnest(CASE WHEN COALESCE(json_array_length(json_extract(body, '$.findings')), 0) > 0
                              THEN range(CAST(json_array_length(json_extract(body, '$.findings')) AS BIGINT))
                              ELSE [NULL] END) AS fi
           FROM mk),
    mp AS (SELECT src_file, line_no, report_id, body, fi,
                  unnest(CASE WHEN fi IS NOT NULL AND COALESCE(json_array_length(json_extract(body,
                                   '$.findings[' || fi || '].parts')), 0) > 0
                              THEN range(CAST(json_array_length(json_extract(body, '$.findings[' || fi || '].parts')) AS BIGINT))
                              ELSE [NULL] END) AS pi
           FROM mf),
    parts AS (SELECT src_file, line_no, report_id, CAST(fi AS INTEGER) AS finding_pos,
                     json_extract_string(body, '$.findings[' || fi || '].zone') AS zone,
                     CAST(pi AS INTEGER) AS part_pos,
                     json_extract_string(body, '$.findings[' || fi || '].parts[' || pi || '].part_no') AS part_no,
                     json_extract_string(body, '$.findings[' || fi || '].parts[' || pi || '].damage.kind') AS damage_kind,
                     TRY_CAST(json_extract(body, '$.findings[' || fi || '].parts[' || pi || '].damage.size_mm') AS DOUBLE) AS size_mm,
                     TRY_CAST(json_extract(body, '$.findings[' || fi || '].parts[' || pi || '].damage.depth_mm') AS DOUBLE) AS depth_mm
              FROM mp)
        SELECT src_file, line_no, report_id, finding_pos, zone, part_pos, part_no, damage_kind, size_mm, depth_mm
        FROM parts
