WITH m AS (SELECT DISTINCT ON (src_file, line_no) src_file, line_no, body FROM damage_report_json),
     t AS (SELECT DISTINCT ON (src_file, line_no) src_file, line_no, body FROM damage_txn_json)
SELECT 'master' AS feed, src_file, line_no, CAST(length(body) AS INTEGER) AS body_chars
FROM m WHERE NOT (json_valid(body) AND starts_with(ltrim(body), '{'))
UNION ALL
SELECT 'transaction', src_file, line_no, CAST(length(body) AS INTEGER)
FROM t WHERE NOT (json_valid(body) AND starts_with(ltrim(body), '{'))
