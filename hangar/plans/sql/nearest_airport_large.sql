WITH found AS (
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
                         json_extract_string(body, '$.owner.site.code') AS site_code,
                         TRY_CAST(json_extract(body, '$.owner.site.geo.point.lat') AS DOUBLE) AS lat,
                         TRY_CAST(json_extract(body, '$.owner.site.geo.point.lon') AS DOUBLE) AS lon,
                         TRY_CAST(json_extract(body, '$.owner.site.geo.elevation_ft') AS INTEGER) AS elevation_ft
                  FROM mk)
            SELECT *, COALESCE(lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90
                               AND lon BETWEEN -180 AND 180, false) AS has_point
            FROM g),
points AS (SELECT DISTINCT report_id, lat, lon FROM found WHERE has_point),
measured AS (
    SELECT p.*, a.airfield_id, a.name, a.kind,
           2 * 6371.0088 * asin(LEAST(1, sqrt(pow(sin(radians(a.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - p.lon) / 2), 2)))) AS distance_km
    FROM points p, airfields a WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL)
SELECT * FROM measured
QUALIFY row_number() OVER (PARTITION BY report_id, lat, lon ORDER BY distance_km, airfield_id) = 1
