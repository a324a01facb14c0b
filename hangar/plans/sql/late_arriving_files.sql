SELECT DISTINCT relative_path, last_modified, registered_at,
       CAST(floor((epoch_us(registered_at) - epoch_us(last_modified)) / 86400000000) AS INTEGER) AS lag_days
FROM staged_files WHERE registered_at > last_modified + INTERVAL 7 DAYS
