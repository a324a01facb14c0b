WITH
    md AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_report_json),
    mv AS (SELECT src_file, line_no, loaded_at, body,
                  upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
                  TRY_CAST(json_extract(body, '$.version') AS INTEGER) AS version
           FROM md WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
    mk AS (SELECT * FROM mv WHERE report_id IS NOT NULL AND report_id <> ''),
    ml AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id
                   ORDER BY version DESC NULLS LAST, loaded_at DESC, src_file DESC, line_no DESC) AS rn
                   FROM mk) WHERE rn = 1)
        SELECT src_file, line_no, loaded_at, report_id, version,
               TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS reported_at,
               json_extract_string(body, '$.status') AS status,
               json_extract_string(body, '$.severity') AS severity,
               json_extract_string(body, '$.aircraft.tail_num') AS tail_num,
               json_extract_string(body, '$.aircraft.model.family') AS model_family,
               json_extract_string(body, '$.aircraft.model.series') AS model_series,
               json_extract_string(body, '$.owner.name') AS owner_name,
               json_extract_string(body, '$.owner.org.carrier') AS carrier,
               json_extract_string(body, '$.owner.org.contact.email') AS email,
               json_extract_string(body, '$.owner.org.contact.phone') AS phone,
               TRY_CAST(json_extract(body, '$.owner.site.location_id') AS BIGINT) AS location_id,
               json_extract_string(body, '$.owner.site.code') AS site_code,
               TRY_CAST(json_extract(body, '$.owner.site.geo.point.lat') AS DOUBLE) AS lat,
               TRY_CAST(json_extract(body, '$.owner.site.geo.point.lon') AS DOUBLE) AS lon,
               TRY_CAST(json_extract(body, '$.owner.site.geo.elevation_ft') AS INTEGER) AS elevation_ft,
               CAST(COALESCE(json_array_length(json_extract(body, '$.findings')), 0) AS INTEGER) AS finding_count,
               CAST(COALESCE(list_sum(list_transform(json_extract(body, '$.findings[*]'),
                    lambda f: COALESCE(json_array_length(json_extract(f, '$.parts')), 0))), 0) AS INTEGER) AS part_count,
               CAST(json_extract(body, '$.tags') AS VARCHAR[]) AS tags,
               list_transform(json_extract(body, '$.media[*]'), lambda m: json_extract_string(m, '$.file')) AS media_files,
               json_extract_string(body, '$.narrative') AS narrative
        FROM mk
