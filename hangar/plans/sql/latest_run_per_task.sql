WITH r AS (SELECT DISTINCT * FROM task_runs),
     o AS (SELECT *, row_number() OVER (PARTITION BY upper(name)
                                        ORDER BY scheduled_time DESC, run_id DESC) AS rn FROM r)
SELECT upper(name) AS task, run_id, state, error_message, scheduled_time, completed_time
FROM o WHERE rn = 1
