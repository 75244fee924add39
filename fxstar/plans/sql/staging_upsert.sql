-- Staging after applying each key's latest passed change: new keys inserted
-- with the run time (midnight UTC after the latest landing day), known keys
-- updated only when their stored log position is null or older.
WITH p AS (
  SELECT (CAST(CAST(max(kafka_ts) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) AT TIME ZONE 'UTC'
         AS run_ts FROM rate_changes
), rec AS (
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
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rate_date, char_code
                                              ORDER BY lsn DESC NULLS LAST, kafka_ts DESC NULLS LAST,
                                                       kafka_partition DESC, kafka_offset DESC) AS pick
                 FROM passed)
  WHERE pick = 1
)
SELECT s.event_ts, s.rate_date,
       CASE WHEN u THEN l.val_id ELSE s.val_id END AS val_id,
       CASE WHEN u THEN l.num_code ELSE s.num_code END AS num_code,
       s.char_code,
       CASE WHEN u THEN l.nominal ELSE s.nominal END AS nominal,
       CASE WHEN u THEN l.name ELSE s.name END AS name,
       CASE WHEN u THEN l.value ELSE s.value END AS value,
       CASE WHEN u THEN l.lsn ELSE s.source_lsn END AS source_lsn
FROM (SELECT s.*, l.rate_date IS NOT NULL AND (s.source_lsn IS NULL OR s.source_lsn < l.lsn) AS u,
             l.rate_date AS l_date, l.char_code AS l_code
      FROM stg_rates s LEFT JOIN latest l ON s.rate_date = l.rate_date AND s.char_code = l.char_code) s
LEFT JOIN latest l ON l.rate_date = s.l_date AND l.char_code = s.l_code
UNION ALL
SELECT p.run_ts AS event_ts, l.rate_date, l.val_id, l.num_code, l.char_code, l.nominal, l.name, l.value,
       l.lsn AS source_lsn
FROM latest l CROSS JOIN p
WHERE NOT EXISTS (SELECT 1 FROM stg_rates s WHERE s.rate_date = l.rate_date AND s.char_code = l.char_code)
