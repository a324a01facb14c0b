SELECT year, quarter, COUNT(*) AS flights_cnt, AVG(arr_delay) AS avg_arr_delay
FROM flights WHERE arr_delay IS NOT NULL GROUP BY year, quarter
