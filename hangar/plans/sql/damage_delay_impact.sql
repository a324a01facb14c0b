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
    r AS (SELECT report_id, json_extract_string(body, '$.aircraft.tail_num') AS tail_num,
                 json_extract_string(body, '$.severity') AS severity,
                 CAST(TRY_CAST(json_extract_string(body, '$.reported_at') AS TIMESTAMPTZ) AS DATE) AS day FROM ml),
    f AS (SELECT DISTINCT * FROM flights),
    j AS (SELECT r.*, f.cancelled, f.arr_delay, f.fl_date - r.day AS gap FROM r LEFT JOIN f ON f.tail_num = r.tail_num)
SELECT report_id, tail_num, severity,
       COUNT(*) FILTER (cancelled <> 1 AND gap BETWEEN -30 AND -1) AS flown_before,
       COUNT(*) FILTER (cancelled <> 1 AND gap BETWEEN 1 AND 30) AS flown_after,
       COUNT(*) FILTER (cancelled = 1 AND gap BETWEEN -30 AND -1) AS cancelled_before,
       COUNT(*) FILTER (cancelled = 1 AND gap BETWEEN 1 AND 30) AS cancelled_after,
       AVG(arr_delay) FILTER (gap BETWEEN -30 AND -1) AS avg_delay_before,
       AVG(arr_delay) FILTER (gap BETWEEN 1 AND 30) AS avg_delay_after,
       MIN(gap) FILTER (cancelled <> 1 AND gap > 0) AS days_idle
FROM j GROUP BY report_id, tail_num, severity
