WITH r AS (SELECT DISTINCT * FROM task_runs)
SELECT upper(name) AS task, COUNT(*) AS runs,
       SUM(CASE WHEN state = 'SUCCEEDED' THEN 1 ELSE 0 END) AS succeeded,
       SUM(CASE WHEN state = 'FAILED' THEN 1 ELSE 0 END) AS failed,
       SUM(CASE WHEN state = 'SKIPPED' THEN 1 ELSE 0 END) AS skipped,
       SUM(CASE WHEN state = 'FAILED' THEN 1 ELSE 0 END) / COUNT(*) AS failure_rate,
       AVG(epoch_us(completed_time) - epoch_us(query_start_time)) / 1e6 AS avg_seconds,
       MAX(epoch_us(completed_time) - epoch_us(query_start_time)) / 1e6 AS max_seconds
FROM r GROUP BY 1
