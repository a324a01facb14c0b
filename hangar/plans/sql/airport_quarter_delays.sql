SELECT f.origin, f.year, f.quarter, trim(l.name) AS name, l.region,
       f.flights_cnt, f.late_cnt, f.avg_arr_delay
FROM (SELECT origin, year, quarter, COUNT(*) AS flights_cnt,
             SUM(CASE WHEN arr_delay >= 15 THEN 1 ELSE 0 END) AS late_cnt,
             AVG(arr_delay) AS avg_arr_delay
      FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin, year, quarter) f
LEFT JOIN locations l ON l.code = f.origin
