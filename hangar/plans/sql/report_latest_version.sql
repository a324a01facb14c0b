WITH d AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_report_json),
v AS (
    SELECT upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
           TRY_CAST(json_extract(body, '$.version') AS INTEGER) AS version,
           json_extract_string(body, '$.status') AS status,
           json_extract_string(body, '$.severity') AS severity,
           loaded_at, src_file, line_no
    FROM d WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
k AS (SELECT * FROM v WHERE report_id IS NOT NULL AND report_id <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY version DESC NULLS LAST,
             loaded_at DESC, src_file DESC, line_no DESC) AS rn,
             COUNT(DISTINCT version) OVER (PARTITION BY report_id) AS versions
      FROM k)
SELECT report_id, version, status, severity, loaded_at, CAST(versions AS INTEGER) AS versions
FROM o WHERE rn = 1
