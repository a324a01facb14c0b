WITH r AS (SELECT DISTINCT * FROM task_runs),
     w AS (SELECT * FROM r
           WHERE scheduled_time >= (SELECT MAX(scheduled_time) FROM r) - INTERVAL 6 HOURS
             AND scheduled_time <= (SELECT MAX(scheduled_time) FROM r)
           ORDER BY scheduled_time DESC, run_id DESC LIMIT 50),
     n AS (SELECT * FROM w WHERE name ILIKE '%docs_t%')
SELECT CAST(row_number() OVER (ORDER BY completed_time DESC NULLS FIRST, run_id DESC) AS INTEGER) AS rank,
       name, state, error_message, scheduled_time, completed_time
FROM n
