WITH legs AS (
    SELECT tail_num, fl_date, crs_dep_time, origin, dest, op_carrier, op_carrier_fl_num,
           MAX(arr_delay) AS arr_delay, MAX(dep_delay) AS dep_delay
    FROM flights WHERE tail_num IS NOT NULL AND cancelled <> 1 GROUP BY ALL),
timed AS (
    SELECT legs.*, (fl_date - DATE '1970-01-01') * 1440 + crs_dep_time // 100 * 60 + crs_dep_time % 100 - utc_offset_min AS left_at
    FROM legs JOIN locations ON code = origin),
followed AS (
    SELECT dest, left_at, GREATEST(arr_delay, 0) + 0 * arr_delay AS late, LEAD(origin) OVER w AS next_origin,
           LEAD(left_at) OVER w AS next_left, LEAD(dep_delay) OVER w AS next_delay
    FROM timed WINDOW w AS (PARTITION BY tail_num ORDER BY left_at, origin, dest, op_carrier, op_carrier_fl_num))
SELECT dest AS airport, COUNT(*) AS turns, SUM(late) AS minutes_in, SUM(LEAST(late, GREATEST(next_delay, 0))) AS minutes_passed,
       SUM(late) - SUM(LEAST(late, GREATEST(next_delay, 0))) AS minutes_absorbed
FROM followed
WHERE next_origin = dest AND next_left - left_at <= 1440 AND late IS NOT NULL AND next_delay IS NOT NULL
GROUP BY dest
