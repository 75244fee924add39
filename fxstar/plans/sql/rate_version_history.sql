-- Every version of each rate: from a change of a business column, or the first after a delete, to the next version or delete.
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
), typed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, op,
         TRY_CAST(json_extract_string(env, '$.source.ts_ms') AS BIGINT) AS ts_ms,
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
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rate_date, char_code, lsn
                                              ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS pick
                 FROM typed WHERE src_table = 'raw.daily_rates' AND lsn IS NOT NULL AND rate_date IS NOT NULL
                                  AND char_code IS NOT NULL)
  WHERE pick = 1
), compared AS (
  SELECT *, lag(op) OVER k AS old_op, (val_id, num_code, nominal, name, value) IS DISTINCT FROM
            (lag(val_id) OVER k, lag(num_code) OVER k, lag(nominal) OVER k, lag(name) OVER k, lag(value) OVER k) AS differs
  FROM one WINDOW k AS (PARTITION BY rate_date, char_code ORDER BY lsn)
), turns AS (
  SELECT *, lead(lsn) OVER k AS to_lsn, lead(ts_ms) OVER k AS to_ms
  FROM compared WHERE op = 'd' OR old_op IS NULL OR old_op = 'd' OR differs
  WINDOW k AS (PARTITION BY rate_date, char_code ORDER BY lsn)
)
SELECT rate_date, char_code, lsn AS from_lsn, to_lsn, make_timestamptz(ts_ms * 1000) AS valid_from,
       make_timestamptz(to_ms * 1000) AS valid_to, val_id, num_code, nominal, name, value
FROM turns WHERE op <> 'd'
