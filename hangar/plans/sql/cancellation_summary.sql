SELECT origin, CAST(date_trunc('month', fl_date) AS DATE) AS month_start, reason, COUNT(*) AS flights
FROM (SELECT origin, fl_date, cancellation_code AS reason FROM flights WHERE cancelled = 1
      UNION ALL
      SELECT origin, fl_date, 'DIVERTED' FROM flights WHERE diverted = 1)
GROUP BY 1, 2, 3
