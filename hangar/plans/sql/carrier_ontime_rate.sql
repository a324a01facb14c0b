SELECT op_carrier, CAST(year(fl_date) AS INTEGER) AS year, 'Q' || quarter(fl_date) AS quarter,
       COUNT(*) AS scheduled,
       SUM(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) AS cancelled_cnt,
       SUM(CASE WHEN diverted = 1 THEN 1 ELSE 0 END) AS diverted_cnt,
       COUNT(arr_delay) AS arrived,
       CASE WHEN COUNT(arr_delay) > 0
            THEN SUM(CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END) / COUNT(arr_delay) END AS ontime_rate
FROM flights GROUP BY 1, 2, 3
