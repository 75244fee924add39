-- Rises of at least 5% over the previous stored rate (100 * rate >= 105 * prev,
-- prev > 0), dated through the calendar dimension; change rounded to 4 places.
WITH p AS (
  SELECT f.rate_date_key, c.char_code, f.rate_value,
         lag(f.rate_value) OVER (PARTITION BY c.char_code ORDER BY f.rate_date_key) AS prev_rate
  FROM fact_rate f
  JOIN dim_currency c ON f.currency_key = c.currency_key
), u AS (
  SELECT *, CAST((rate_value - prev_rate) * 10000 AS HUGEINT) AS num, CAST(prev_rate * 10000 AS HUGEINT) AS den
  FROM p
  WHERE prev_rate > 0 AND rate_value * 100 >= prev_rate * 105
)
SELECT d.full_date AS rate_date, u.char_code,
       CAST(CAST((CASE WHEN num < 0 THEN -1 ELSE 1 END) * ((2 * abs(num) * 10000 + den) // (2 * den)) AS DECIMAL(38,0))
            * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS change_pct,
       u.prev_rate AS prev_value, u.rate_value AS new_value
FROM u JOIN dim_date d ON u.rate_date_key = d.date_key
