-- Staging after the rows it lacks or holds differently were taken from the raw table, read at the greatest passed lsn.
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
), p AS (
  SELECT (CAST(CAST(max(kafka_ts) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) AT TIME ZONE 'UTC'
         AS run_ts, (SELECT max(lsn) FROM passed) AS read_lsn FROM rate_changes
), both_sides AS (
  SELECT s.*, r.val_id AS r_val_id, r.num_code AS r_num_code, r.nominal AS r_nominal, r.name AS r_name, r.value AS r_value,
         p.read_lsn, r.rate_date IS NOT NULL AND NOT coalesce(s.source_lsn > p.read_lsn, false)
         AND (r.val_id, r.num_code, r.nominal, r.name, r.value)
             IS DISTINCT FROM (s.val_id, s.num_code, s.nominal, s.name, s.value) AS mend
  FROM stg_rates s CROSS JOIN p LEFT JOIN raw_rates r ON r.rate_date = s.rate_date AND r.char_code = s.char_code
)
SELECT event_ts, rate_date, CASE WHEN mend THEN r_val_id ELSE val_id END AS val_id,
       CASE WHEN mend THEN r_num_code ELSE num_code END AS num_code, char_code,
       CASE WHEN mend THEN r_nominal ELSE nominal END AS nominal, CASE WHEN mend THEN r_name ELSE name END AS name,
       CASE WHEN mend THEN r_value ELSE value END AS value, CASE WHEN mend THEN read_lsn ELSE source_lsn END AS source_lsn
FROM both_sides
UNION ALL
SELECT p.run_ts, r.rate_date, r.val_id, r.num_code, r.char_code, r.nominal, r.name, r.value, p.read_lsn
FROM raw_rates r CROSS JOIN p
WHERE NOT EXISTS (SELECT 1 FROM stg_rates s WHERE s.rate_date = r.rate_date AND s.char_code = r.char_code)
