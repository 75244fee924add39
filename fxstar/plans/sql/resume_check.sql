-- Keys whose latest passed change staging lacks, with what the recorded offsets say about that change's records.
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS rn FROM rate_changes)
  WHERE rn = 1
), m AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
              CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT' THEN json_extract(msg_value, '$.payload')
                   ELSE json(msg_value) END END AS env
  FROM rec
), passed AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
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
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rate_date, char_code
                                              ORDER BY lsn DESC NULLS LAST, kafka_ts DESC NULLS LAST,
                                                       kafka_partition DESC, kafka_offset DESC) AS pick
                 FROM passed)
  WHERE pick = 1
), lacking AS (
  SELECT l.* FROM latest l LEFT JOIN stg_rates s ON s.rate_date = l.rate_date AND s.char_code = l.char_code
  WHERE s.rate_date IS NULL
     OR ((l.val_id, l.num_code, l.nominal, l.name, l.value) IS DISTINCT FROM (s.val_id, s.num_code, s.nominal, s.name, s.value)
         AND NOT coalesce(s.source_lsn > l.lsn, false))
), records AS (
  SELECT k.rate_date, k.char_code, k.lsn, p.kafka_offset,
         EXISTS (SELECT 1 FROM applied_ranges a WHERE a.topic = p.topic AND a.kafka_partition = p.kafka_partition
                 AND p.kafka_offset BETWEEN a.first_offset AND a.last_offset) AS covered,
         (SELECT max(last_offset) FROM applied_ranges a
          WHERE a.topic = p.topic AND a.kafka_partition = p.kafka_partition) AS position
  FROM lacking k JOIN passed p ON p.rate_date = k.rate_date AND p.char_code = k.char_code AND p.lsn IS NOT DISTINCT FROM k.lsn
)
SELECT rate_date, char_code,
       CASE WHEN bool_or(covered) THEN 'not_stored'
            WHEN bool_or(position IS NULL OR kafka_offset > position) THEN 'pending' ELSE 'skipped' END AS status, lsn
FROM records GROUP BY rate_date, char_code, lsn
