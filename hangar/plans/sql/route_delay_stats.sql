SELECT origin, dest, COUNT(*) AS flights_cnt, AVG(dep_delay) AS avg_dep_delay,
       AVG(arr_delay) AS avg_arr_delay, MAX(arr_delay) AS max_arr_delay, MAX(distance) AS distance
FROM flights GROUP BY origin, dest
