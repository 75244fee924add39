-- Per landing day: passed changes, distinct rate keys, the largest lag from
-- the source commit to landing (whole ms, truncated), and the oldest rate date touched.
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS rn FROM rate_changes)
  WHERE rn = 1
), m AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
              CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT' THEN json_extract(msg_value, '$.payload')
                   ELSE json(msg_value) END END AS env
  FROM rec
), passed AS (
  SELECT kafka_ts, TRY_CAST(json_extract_string(env, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
         DATE '1970-01-01' + TRY_CAST(json_extract_string(env, '$.after.rate_date') AS INTEGER) AS rate_date,
         json_extract_string(env, '$.after.char_code') AS char_code
  FROM m
  WHERE json_extract_string(env, '$.op') IN ('r', 'c', 'u')
    AND json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') = 'raw.daily_rates'
    AND json_extract_string(env, '$.after.rate_date') IS NOT NULL
    AND json_extract_string(env, '$.after.char_code') IS NOT NULL
)
SELECT CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS land_date, CAST(count(*) AS BIGINT) AS n_changes,
       CAST(count(DISTINCT (rate_date, char_code)) AS BIGINT) AS n_keys,
       max(epoch_us(kafka_ts) // 1000 - source_ts_ms) AS max_lag_ms, min(rate_date) AS oldest_rate_date
FROM passed GROUP BY CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE)
