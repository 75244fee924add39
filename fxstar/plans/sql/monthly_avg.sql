-- Count, exact sum and mean (rounded half away from zero to 4 places, in
-- integer units of 0.0001) of the rates per month and currency.
WITH s AS (
  SELECT d.month_start, c.char_code, f.rate_value
  FROM fact_rate f
  JOIN dim_date d ON f.rate_date_key = d.date_key
  JOIN dim_currency c ON f.currency_key = c.currency_key
), g AS (
  SELECT month_start, char_code, count(*) AS n, sum(rate_value) AS sv,
         CAST(sum(rate_value) * 10000 AS HUGEINT) AS units
  FROM s GROUP BY month_start, char_code
)
SELECT month_start, char_code, CAST(n AS BIGINT) AS n_rates, CAST(sv AS DECIMAL(38,4)) AS sum_value,
       CAST(CAST((CASE WHEN units < 0 THEN -1 ELSE 1 END) * ((2 * abs(units) + n) // (2 * n)) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) AS avg_rate
FROM g
