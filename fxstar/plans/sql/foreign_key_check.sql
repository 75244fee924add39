-- Fact rows whose date or currency key has no dimension row.
WITH j AS (
  SELECT f.rate_date_key, f.currency_key,
         EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.rate_date_key) AS has_d,
         EXISTS (SELECT 1 FROM dim_currency c WHERE c.currency_key = f.currency_key) AS has_c
  FROM fact_rate f
)
SELECT rate_date_key, currency_key,
       CASE WHEN NOT has_d AND NOT has_c THEN 'both' WHEN NOT has_c THEN 'currency' ELSE 'date' END AS missing
FROM j WHERE NOT (has_d AND has_c)
