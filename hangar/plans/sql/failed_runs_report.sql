WITH r AS (SELECT DISTINCT * FROM task_runs)
SELECT upper(name) AS task, CAST(scheduled_time AS DATE) AS day,
       CASE WHEN contains(error_message, ':') THEN trim(split_part(error_message, ':', 1))
            ELSE error_message END AS error_kind,
       COUNT(*) AS failures
FROM r WHERE state = 'FAILED' AND name ILIKE '%docs_t%'
GROUP BY 1, 2, 3
