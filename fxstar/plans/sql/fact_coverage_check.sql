-- Operational rows the star load would drop, or whose stored fact differs.
WITH o AS (
  SELECT rate_date, char_code, value AS ods_value,
         CAST(year(rate_date) * 10000 + month(rate_date) * 100 + day(rate_date) AS INTEGER) AS rate_date_key
  FROM ods_rates
), r AS (
  SELECT o.*, EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = o.rate_date_key) AS has_d, c.currency_key
  FROM o LEFT JOIN dim_currency c ON o.char_code = c.char_code
), j AS (
  SELECT r.*, f.rate_value AS fv, f.rate_date_key IS NOT NULL AS has_f
  FROM r LEFT JOIN fact_rate f ON f.rate_date_key = r.rate_date_key AND f.currency_key = r.currency_key
), s AS (
  SELECT *, CASE WHEN NOT has_d OR currency_key IS NULL THEN 'no_dimension'
                 WHEN NOT has_f THEN 'missing_fact'
                 WHEN fv IS DISTINCT FROM ods_value THEN 'different' END AS status
  FROM j
)
SELECT rate_date, char_code, status, ods_value,
       CASE WHEN has_d AND currency_key IS NOT NULL THEN fv END AS fact_value
FROM s WHERE status IS NOT NULL
