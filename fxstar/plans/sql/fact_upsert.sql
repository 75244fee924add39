-- Resolved operational rows written into the fact with the run time
-- (midnight UTC after the latest operational date); other facts unchanged.
WITH p AS (
  SELECT (CAST(max(rate_date) + INTERVAL 1 DAY AS TIMESTAMP)) AT TIME ZONE 'UTC' AS run_ts FROM ods_rates
), src AS (
  SELECT DISTINCT d.date_key AS rate_date_key, c.currency_key, o.value AS rate_value
  FROM ods_rates o
  JOIN dim_date d ON d.date_key = CAST(year(o.rate_date) * 10000 + month(o.rate_date) * 100 + day(o.rate_date) AS INTEGER)
  JOIN dim_currency c ON c.char_code = o.char_code
)
SELECT s.rate_date_key, s.currency_key, s.rate_value, p.run_ts AS load_ts FROM src s CROSS JOIN p
UNION ALL
SELECT f.rate_date_key, f.currency_key, f.rate_value, f.load_ts
FROM fact_rate f
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.rate_date_key = f.rate_date_key AND s.currency_key = f.currency_key)
