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
    r AS (SELECT tail_num, CAST(reported_at AS DATE) AS day FROM ml WHERE tail_num IS NOT NULL AND reported_at IS NOT NULL),
    f AS (SELECT * FROM (SELECT DISTINCT * FROM flights) WHERE tail_num IS NOT NULL AND fl_date IS NOT NULL),
    months AS (SELECT CAST(unnest(range(DATE '2018-02-01', DATE '2021-01-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
    known AS (SELECT tail_num, min(day) AS day FROM (SELECT tail_num, fl_date AS day FROM f UNION ALL SELECT * FROM r) GROUP BY 1),
    grid AS (SELECT tail_num, month_start FROM known JOIN months ON day < month_start),
    flying AS (SELECT tail_num, month_start, count(*) FILTER (cancelled IS DISTINCT FROM 1) AS flown,
                      count(*) FILTER (cancelled = 1) AS cancelled, count(*) FILTER (arr_delay >= 15) AS late,
                      avg(arr_delay) AS avg_arr_delay,
                      count(DISTINCT origin) FILTER (cancelled IS DISTINCT FROM 1) AS airports
               FROM f JOIN months ON fl_date < month_start AND fl_date >= month_start - 90 GROUP BY 1, 2),
    damage AS (SELECT tail_num, month_start, count(*) FILTER (day < month_start) AS reports,
                      CAST(month_start - max(day) FILTER (day < month_start) AS INTEGER) AS days_since_report,
                      bool_or(date_trunc('month', day) = month_start) AS damaged
               FROM r CROSS JOIN months GROUP BY 1, 2)
SELECT tail_num, month_start, coalesce(flown, 0) AS flown, coalesce(cancelled, 0) AS cancelled, coalesce(late, 0) AS late,
       avg_arr_delay, coalesce(airports, 0) AS airports, coalesce(reports, 0) AS reports, days_since_report,
       coalesce(damaged, false) AS damaged
FROM grid LEFT JOIN flying USING (tail_num, month_start) LEFT JOIN damage USING (tail_num, month_start)
