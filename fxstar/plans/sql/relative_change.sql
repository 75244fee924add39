-- (rate - prev) / prev rounded half away from zero to 8 places, computed in
-- integer units of 0.0001; null without a nonzero predecessor.
WITH p AS (
  SELECT f.rate_date_key, c.char_code, f.rate_value,
         lag(f.rate_value) OVER (PARTITION BY c.char_code ORDER BY f.rate_date_key) AS prev_rate
  FROM fact_rate f
  JOIN dim_currency c ON f.currency_key = c.currency_key
), u AS (
  SELECT *, CAST((rate_value - prev_rate) * 10000 AS HUGEINT) AS num, CAST(prev_rate * 10000 AS HUGEINT) AS den
  FROM p
)
SELECT rate_date_key, char_code, rate_value, prev_rate,
       CASE WHEN den <> 0 THEN
         CAST(CAST((CASE WHEN (num < 0) <> (den < 0) THEN -1 ELSE 1 END)
                   * ((2 * abs(num) * 100000000 + abs(den)) // (2 * abs(den))) AS DECIMAL(38,0))
              * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(38,8))
       END AS change
FROM u
