WITH docs AS (
  SELECT DISTINCT relative_path, registered_at, regexp_extract(relative_path, '^[^_]+') AS report_id
  FROM staged_files
  WHERE content[1:5] = '%PDF-'::BLOB AND contains(hex(content), hex('%%EOF')) AND NOT starts_with(relative_path, '_')
), log AS (
  SELECT DISTINCT * REPLACE (upper(name) AS name) FROM (SELECT DISTINCT * FROM task_runs)
), ingested AS (
  SELECT d.*, (SELECT arg_min(completed_time, (scheduled_time, completed_time)) FROM log
               WHERE name = 'DOCS_T1_INGEST' AND state = 'SUCCEEDED' AND completed_time IS NOT NULL
                 AND scheduled_time >= d.registered_at) AS ingested_at
  FROM docs d
), parsed AS (
  SELECT i.*, (SELECT arg_min(completed_time, (scheduled_time, completed_time)) FROM log
               WHERE name = 'DOCS_T2_PARSE' AND state = 'SUCCEEDED' AND completed_time IS NOT NULL
                 AND scheduled_time >= i.ingested_at) AS parsed_at
  FROM ingested i
)
SELECT relative_path, registered_at, report_id, ingested_at, parsed_at,
       CAST(floor((epoch_us(parsed_at) - epoch_us(registered_at)) / 1000000) AS BIGINT) AS wait_seconds,
       (SELECT count(*) FROM log WHERE name IN ('DOCS_T1_INGEST', 'DOCS_T2_PARSE') AND state = 'FAILED'
          AND scheduled_time >= registered_at AND (parsed_at IS NULL OR scheduled_time < parsed_at)) AS failed_runs
FROM parsed
