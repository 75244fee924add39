-- Why each distinct landed record may not reach staging, or "passed".
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset) AS rn FROM rate_changes)
  WHERE rn = 1
), m AS (
  SELECT *, CASE WHEN msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
              CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT' THEN json_extract(msg_value, '$.payload')
                   ELSE json(msg_value) END END AS env
  FROM rec
), e AS (
  SELECT *, json_extract_string(env, '$.op') AS op,
         json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') AS src_table
  FROM m
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN msg_value IS NULL THEN 'tombstone'
            WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'unparseable'
            WHEN src_table IS NULL OR src_table <> 'raw.daily_rates' THEN 'other_table'
            WHEN op = 'd' THEN 'delete'
            WHEN json_extract_string(env, '$.after.rate_date') IS NULL
              OR json_extract_string(env, '$.after.char_code') IS NULL THEN 'no_image'
            ELSE 'passed' END AS reason
FROM e
