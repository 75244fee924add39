-- Typed rows of distinct landed records holding a change envelope (bare or
-- under "payload"): image is "after", or "before" for deletes.
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS rn FROM rate_changes)
  WHERE rn = 1
), m AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
              CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT' THEN json_extract(msg_value, '$.payload')
                   ELSE json(msg_value) END END AS env
  FROM rec
), e AS (
  SELECT *, json_extract_string(env, '$.op') AS op FROM m
), i AS (
  SELECT *, CASE WHEN op = 'd' THEN json_extract(env, '$.before') ELSE json_extract(env, '$.after') END AS img
  FROM e WHERE op IN ('r', 'c', 'u', 'd')
)
SELECT kafka_partition, kafka_offset, kafka_ts, op,
       TRY_CAST(json_extract_string(env, '$.source.lsn') AS BIGINT) AS lsn,
       json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') AS src_table,
       DATE '1970-01-01' + TRY_CAST(json_extract_string(img, '$.rate_date') AS INTEGER) AS rate_date,
       json_extract_string(img, '$.val_id') AS val_id,
       json_extract_string(img, '$.num_code') AS num_code,
       json_extract_string(img, '$.char_code') AS char_code,
       TRY_CAST(json_extract_string(img, '$.nominal') AS INTEGER) AS nominal,
       json_extract_string(img, '$.name') AS name,
       TRY_CAST(json_extract_string(img, '$.value') AS DECIMAL(18,4)) AS value,
       TRY_CAST(json_extract_string(img, '$.load_ts') AS TIMESTAMPTZ) AS load_ts
FROM i
