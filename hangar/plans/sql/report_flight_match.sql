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
        a AS (SELECT report_id, json_extract_string(body, '$.aircraft.tail_num') AS tail_num,
                     CAST(TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS DATE) AS d FROM ml),
        c AS (SELECT a.report_id, f.*, row_number() OVER (PARTITION BY a.report_id
                     ORDER BY f.fl_date DESC, f.crs_dep_time DESC, f.origin, f.dest, f.op_carrier_fl_num) AS rn
              FROM a JOIN flights f ON f.tail_num = a.tail_num AND f.cancelled <> 1 AND f.fl_date <= a.d)
        SELECT a.report_id, a.tail_num, c.fl_date, c.crs_dep_time, c.origin, c.dest, c.op_carrier,
               c.op_carrier_fl_num, c.arr_delay, CAST(a.d - c.fl_date AS INTEGER) AS days_before
        FROM a LEFT JOIN c ON c.report_id = a.report_id AND c.rn = 1
