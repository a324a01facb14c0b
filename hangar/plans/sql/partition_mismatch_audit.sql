SELECT year, quarter, month, CAST(year(fl_date) AS INTEGER) AS date_year,
       'Q' || quarter(fl_date) AS date_quarter, CAST(month(fl_date) AS INTEGER) AS date_month,
       COUNT(*) AS rows
FROM flights
WHERE year IS DISTINCT FROM year(fl_date)
   OR quarter IS DISTINCT FROM ('Q' || quarter(fl_date))
   OR month IS DISTINCT FROM month(fl_date)
GROUP BY 1, 2, 3, 4, 5, 6
