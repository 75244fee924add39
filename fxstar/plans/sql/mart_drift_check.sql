-- Stored mart rows that differ from a fresh top-5 ranking of the months the
-- mart holds.
WITH months AS (SELECT DISTINCT month_start FROM top_rates),
s AS (
  SELECT d.month_start, c.char_code, f.rate_value
  FROM fact_rate f
  JOIN dim_date d ON f.rate_date_key = d.date_key
  JOIN dim_currency c ON f.currency_key = c.currency_key
  WHERE d.month_start IN (SELECT month_start FROM months)
), g AS (
  SELECT month_start, char_code, count(*) AS n, CAST(sum(rate_value) * 10000 AS HUGEINT) AS units
  FROM s GROUP BY month_start, char_code
), r AS (
  SELECT month_start, char_code,
         CAST(CAST((CASE WHEN units < 0 THEN -1 ELSE 1 END) * ((2 * abs(units) + n) // (2 * n)) AS DECIMAL(38,0))
              * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) AS avg_rate,
         CAST(dense_rank() OVER (PARTITION BY month_start ORDER BY (units * 10000000000) // n DESC) AS INTEGER)
           AS rank_in_month
  FROM g
), fresh AS (SELECT * FROM r WHERE rank_in_month <= 5)
SELECT coalesce(t.month_start, f.month_start) AS month_start, coalesce(t.char_code, f.char_code) AS char_code,
       CASE WHEN f.char_code IS NULL THEN 'dropped'
            WHEN t.char_code IS NULL THEN 'added'
            WHEN t.rank_in_month IS DISTINCT FROM f.rank_in_month THEN 'rank_changed'
            ELSE 'avg_changed' END AS status,
       t.rank_in_month AS stored_rank, f.rank_in_month AS fresh_rank, t.avg_rate AS stored_avg, f.avg_rate AS fresh_avg
FROM top_rates t FULL OUTER JOIN fresh f ON t.month_start = f.month_start AND t.char_code = f.char_code
WHERE f.char_code IS NULL OR t.char_code IS NULL
   OR t.rank_in_month IS DISTINCT FROM f.rank_in_month OR t.avg_rate IS DISTINCT FROM f.avg_rate
