-- Every staged key written into the operational store with the run time
-- (midnight UTC after the latest landing day of the change topic).
WITH p AS (
  SELECT (CAST(CAST(max(kafka_ts) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)) AT TIME ZONE 'UTC'
         AS run_ts FROM rate_changes
)
SELECT s.rate_date, s.char_code, s.num_code, s.val_id, s.name, s.nominal, s.value, p.run_ts AS load_ts
FROM stg_rates s CROSS JOIN p
UNION ALL
SELECT o.rate_date, o.char_code, o.num_code, o.val_id, o.name, o.nominal, o.value, o.load_ts
FROM ods_rates o
WHERE NOT EXISTS (SELECT 1 FROM stg_rates s WHERE s.rate_date = o.rate_date AND s.char_code = o.char_code)
