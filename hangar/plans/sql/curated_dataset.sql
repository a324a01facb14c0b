WITH d AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_report_json),
v AS (SELECT src_file, line_no, loaded_at, body,
             upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
             TRY_CAST(json_extract(body, '$.version') AS INTEGER) AS version
      FROM d WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
k AS (SELECT *, row_number() OVER (PARTITION BY report_id, version
                                   ORDER BY loaded_at DESC, src_file DESC, line_no DESC) AS rn
      FROM v WHERE report_id IS NOT NULL AND report_id <> ''),
m AS (SELECT report_id, version,
             TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS reported_at,
             json_extract_string(body, '$.status') AS status,
             json_extract_string(body, '$.severity') AS severity,
             json_extract_string(body, '$.aircraft.tail_num') AS tail_num,
             json_extract_string(body, '$.owner.org.carrier') AS carrier,
             json_extract_string(body, '$.owner.name') AS owner_name,
             TRY_CAST(json_extract(body, '$.owner.site.location_id') AS BIGINT) AS location_id,
             json_extract_string(body, '$.owner.site.code') AS site_code,
             TRY_CAST(json_extract(body, '$.owner.site.geo.point.lat') AS DOUBLE) AS lat,
             TRY_CAST(json_extract(body, '$.owner.site.geo.point.lon') AS DOUBLE) AS lon,
             CAST(COALESCE(json_array_length(json_extract(body, '$.findings')), 0) AS INTEGER) AS finding_count,
             CAST(COALESCE(list_sum(list_transform(json_extract(body, '$.findings[*]'),
                  lambda f: COALESCE(json_array_length(json_extract(f, '$.parts')), 0))), 0) AS INTEGER)
                  AS damaged_part_count
      FROM k WHERE rn = 1),
t AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_txn_json),
tv AS (SELECT TRY_CAST(json_extract(body, '$.txn_id') AS BIGINT) AS txn_id,
              upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
              loaded_at, src_file, line_no, body
       FROM t WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
tr AS (SELECT *, row_number() OVER (PARTITION BY txn_id
                                    ORDER BY loaded_at DESC, src_file DESC, line_no DESC) AS rn
       FROM tv WHERE txn_id IS NOT NULL),
tx AS (SELECT txn_id, report_id,
              COALESCE(list_sum(list_transform(json_extract(body, '$.batches[*]'),
                  lambda b: COALESCE(json_array_length(json_extract(b, '$.items')), 0))), 0) AS items
       FROM tr WHERE rn = 1),
tc AS (SELECT report_id, COUNT(*) AS txn_count, SUM(items) AS txn_item_count FROM tx GROUP BY report_id),
mk AS (SELECT relative_path,
              CASE WHEN starts_with(relative_path, '_') THEN NULL
                   ELSE regexp_extract(relative_path, '^[^_]+') END AS rid,
              lower(regexp_extract(regexp_extract(relative_path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS ext
       FROM (SELECT DISTINCT relative_path FROM media_listing)),
ml AS (SELECT rid,
              list_sort(list_distinct(list(relative_path) FILTER (WHERE ext IN ('jpg', 'jpeg', 'png')))) AS image_paths,
              list_sort(list_distinct(list(relative_path) FILTER (WHERE ext IN ('mp4', 'mov')))) AS video_paths
       FROM mk WHERE rid IS NOT NULL GROUP BY rid)
SELECT m.report_id, m.version, m.reported_at, m.status, m.severity, m.tail_num, m.carrier,
       m.owner_name, m.location_id, m.site_code, m.lat, m.lon, trim(l.name) AS location_name,
       l.region, l.country, m.finding_count, m.damaged_part_count,
       COALESCE(tc.txn_count, 0) AS txn_count, COALESCE(tc.txn_item_count, 0) AS txn_item_count,
       COALESCE(ml.image_paths, []) AS image_paths, COALESCE(ml.video_paths, []) AS video_paths
FROM m
LEFT JOIN locations l ON l.location_id = m.location_id
LEFT JOIN tc ON tc.report_id = m.report_id
LEFT JOIN ml ON ml.rid = m.report_id
