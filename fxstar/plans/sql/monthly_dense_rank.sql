-- Dense rank of the exact monthly mean, highest first. The mean is compared
-- as units * 1e10 // n, which keeps any two different means apart.
WITH s AS (
  SELECT d.month_start, c.char_code, f.rate_value
  FROM fact_rate f
  JOIN dim_date d ON f.rate_date_key = d.date_key
  JOIN dim_currency c ON f.currency_key = c.currency_key
), g AS (
  SELECT month_start, char_code, count(*) AS n, CAST(sum(rate_value) * 10000 AS HUGEINT) AS units
  FROM s GROUP BY month_start, char_code
)
SELECT month_start, char_code,
       CAST(CAST((CASE WHEN units < 0 THEN -1 ELSE 1 END) * ((2 * abs(units) + n) // (2 * n)) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) AS avg_rate,
       CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY (units * 10000000000) // n DESC) AS INTEGER)
         AS rank_in_month
FROM g
