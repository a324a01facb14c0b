WITH m AS (
    SELECT CAST(date_trunc('month', fl_date) AS DATE) AS month_start, COUNT(arr_delay) AS flights_cnt,
           AVG(arr_delay) AS avg_arr_delay
    FROM flights GROUP BY 1)
SELECT m.month_start, m.flights_cnt, m.avg_arr_delay, m.avg_arr_delay - p.avg_arr_delay AS change
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
