SELECT CAST(year(fl_date) AS INTEGER) AS year, 'Q' || quarter(fl_date) AS quarter,
       CAST(month(fl_date) AS INTEGER) AS month, COUNT(*) AS rows
FROM flights GROUP BY 1, 2, 3
