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
        a AS (SELECT report_id, json_extract_string(body, '$.owner.site.code') AS site_code,
                     TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS reported_at FROM ml),
        s AS (SELECT origin, year, quarter, COUNT(*) AS flights_cnt,
                     SUM(CASE WHEN arr_delay >= 15 THEN 1 ELSE 0 END) AS late_cnt, AVG(arr_delay) AS avg_arr_delay
              FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1, 2, 3)
        SELECT a.report_id, a.site_code, CAST(year(a.reported_at) AS INTEGER) AS year,
               'Q' || quarter(a.reported_at) AS quarter, s.flights_cnt, s.late_cnt, s.avg_arr_delay
        FROM a LEFT JOIN s ON s.origin = a.site_code AND s.year = year(a.reported_at)
                          AND s.quarter = 'Q' || quarter(a.reported_at)
