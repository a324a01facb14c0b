WITH s AS (
    SELECT op_carrier, CAST(year(fl_date) AS INTEGER) AS year,
           COALESCE(SUM(carrier_delay), 0) AS carrier, COALESCE(SUM(weather_delay), 0) AS weather,
           COALESCE(SUM(nas_delay), 0) AS nas, COALESCE(SUM(security_delay), 0) AS security,
           COALESCE(SUM(late_aircraft_delay), 0) AS late_aircraft
    FROM flights GROUP BY 1, 2),
u AS (
    SELECT op_carrier, year, 'carrier' AS cause, carrier AS minutes,
           carrier + weather + nas + security + late_aircraft AS total FROM s
    UNION ALL SELECT op_carrier, year, 'weather', weather, carrier + weather + nas + security + late_aircraft FROM s
    UNION ALL SELECT op_carrier, year, 'nas', nas, carrier + weather + nas + security + late_aircraft FROM s
    UNION ALL SELECT op_carrier, year, 'security', security, carrier + weather + nas + security + late_aircraft FROM s
    UNION ALL SELECT op_carrier, year, 'late_aircraft', late_aircraft, carrier + weather + nas + security + late_aircraft FROM s)
SELECT op_carrier, year, cause, CAST(minutes AS DOUBLE) AS minutes,
       CASE WHEN total <> 0 THEN minutes / total END AS share
FROM u
