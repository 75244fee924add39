-- Per rate key, the passed change with the greatest (lsn, kafka_ts,
-- kafka_partition, kafka_offset).
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS rn FROM rate_changes)
  WHERE rn = 1
), m AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
              CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT' THEN json_extract(msg_value, '$.payload')
                   ELSE json(msg_value) END END AS env
  FROM rec
), passed AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         TRY_CAST(json_extract_string(env, '$.source.lsn') AS BIGINT) AS lsn,
         DATE '1970-01-01' + TRY_CAST(json_extract_string(env, '$.after.rate_date') AS INTEGER) AS rate_date,
         json_extract_string(env, '$.after.val_id') AS val_id,
         json_extract_string(env, '$.after.num_code') AS num_code,
         json_extract_string(env, '$.after.char_code') AS char_code,
         TRY_CAST(json_extract_string(env, '$.after.nominal') AS INTEGER) AS nominal,
         json_extract_string(env, '$.after.name') AS name,
         TRY_CAST(json_extract_string(env, '$.after.value') AS DECIMAL(18,4)) AS value
  FROM m
  WHERE json_extract_string(env, '$.op') IN ('r', 'c', 'u')
    AND json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') = 'raw.daily_rates'
    AND json_extract_string(env, '$.after.rate_date') IS NOT NULL
    AND json_extract_string(env, '$.after.char_code') IS NOT NULL
)
SELECT rate_date, char_code, val_id, num_code, nominal, name, value, lsn
FROM (SELECT *, row_number() OVER (PARTITION BY rate_date, char_code
                                   ORDER BY lsn DESC NULLS LAST, kafka_ts DESC NULLS LAST,
                                            kafka_partition DESC, kafka_offset DESC) AS pick
      FROM passed)
WHERE pick = 1
