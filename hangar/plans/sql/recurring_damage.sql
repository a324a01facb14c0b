WITH
    md AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_report_json),
    mv AS (SELECT src_file, line_no, loaded_at, body,
                  upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
                  TRY_CAST(json_extract(body, '$.version') AS INTEGER) AS version
           FROM md WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
    mk AS (SELECT * FROM mv WHERE report_id IS NOT NULL AND report_id <> ''),
    ml AS (SELECT *, json_extract_string(body, '$.aircraft.tail_num') AS tail_num,
                  TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS reported_at
           FROM (SELECT *, row_number() OVER (PARTITION BY report_id
                   ORDER BY version DESC NULLS LAST, loaded_at DESC, src_file DESC, line_no DESC) AS rn
                   FROM mk) WHERE rn = 1),
    td AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_txn_json),
    tv AS (SELECT TRY_CAST(json_extract(body, '$.txn_id') AS BIGINT) AS txn_id, loaded_at, src_file, line_no, body
           FROM td WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
    tx AS (SELECT upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
                  json_extract_string(body, '$.kind') AS kind,
                  TRY_CAST(json_extract_string(body, '$.txn_ts') AS TIMESTAMPTZ) AS txn_ts
           FROM (SELECT *, row_number() OVER (PARTITION BY txn_id
                   ORDER BY loaded_at DESC, src_file DESC, line_no DESC) AS rn FROM tv WHERE txn_id IS NOT NULL) WHERE rn = 1),
    z AS (SELECT DISTINCT report_id, tail_num, reported_at, zone
          FROM (SELECT *, unnest(json_extract_string(body, '$.findings[*].zone')) AS zone FROM ml)
          WHERE zone IS NOT NULL AND tail_num IS NOT NULL AND reported_at IS NOT NULL),
    p AS (SELECT b.report_id, b.zone, b.tail_num, b.reported_at, count(*) + 1 AS occurrence,
                 arg_max(a.report_id, (a.reported_at, a.report_id)) AS previous_id, max(a.reported_at) AS previous_at
          FROM z b JOIN z a ON a.tail_num = b.tail_num AND a.zone = b.zone AND a.reported_at < b.reported_at
          GROUP BY ALL)
SELECT report_id, zone, tail_num, reported_at, previous_id, previous_at,
       CAST(floor((epoch_us(reported_at) - epoch_us(previous_at)) / 86400000000) AS INTEGER) AS days_between, occurrence,
       (SELECT count(*) FROM tx WHERE tx.report_id = previous_id AND kind = 'REPAIR'
          AND txn_ts BETWEEN previous_at AND reported_at) AS repairs
FROM p
