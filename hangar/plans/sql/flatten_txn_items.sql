WITH
    td AS (SELECT DISTINCT ON (src_file, line_no) * FROM damage_txn_json),
    tv AS (SELECT TRY_CAST(json_extract(body, '$.txn_id') AS BIGINT) AS txn_id,
                  upper(trim(json_extract_string(body, '$.report_id'))) AS report_id,
                  loaded_at, src_file, line_no, body
           FROM td WHERE json_valid(body) AND starts_with(ltrim(body), '{')),
    tl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id
                   ORDER BY loaded_at DESC, src_file DESC, line_no DESC) AS rn
                   FROM tv WHERE txn_id IS NOT NULL) WHERE rn = 1),
    tb AS (SELECT txn_id, report_id, body,
                  unnest(CASE WHEN COALESCE(json_array_length(json_extract(body, '$.batches')), 0) > 0
                              THEN range(CAST(json_array_length(json_extract(body, '$.batches')) AS BIGINT))
                              ELSE [NULL] END) AS bi
           FROM tl),
    ti AS (SELECT txn_id, report_id, body, bi,
                  unnest(CASE WHEN bi IS NOT NULL AND COALESCE(json_array_length(json_extract(body,
                                   '$.batches[' || bi || '].items')), 0) > 0
                              THEN range(CAST(json_array_length(json_extract(body, '$.batches[' || bi || '].items')) AS BIGINT))
                              ELSE [NULL] END) AS ii
           FROM tb),
    items AS (SELECT txn_id, report_id,
                     TRY_CAST(json_extract(body, '$.batches[' || bi || '].line') AS INTEGER) AS line,
                     CAST(ii AS INTEGER) AS item_pos,
                     json_extract_string(body, '$.batches[' || bi || '].items[' || ii || '].part') AS part,
                     TRY_CAST(json_extract(body, '$.batches[' || bi || '].items[' || ii || '].measure.qty') AS INTEGER) AS qty,
                     upper(json_extract_string(body, '$.batches[' || bi || '].items[' || ii || '].measure.unit')) AS unit,
                     TRY_CAST(json_extract(body, '$.batches[' || bi || '].items[' || ii || '].cost.amount') AS DOUBLE) AS amount,
                     upper(json_extract_string(body, '$.batches[' || bi || '].items[' || ii || '].cost.currency')) AS currency
              FROM ti)
        SELECT txn_id, report_id, line, item_pos, part, qty, unit, amount, currency FROM items
