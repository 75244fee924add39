-- Star rows from the first day of the month four months before the star's
-- latest calendar day, with no upper bound.
WITH p AS (
  SELECT CAST(date_trunc('month', max(full_date)) - INTERVAL 4 MONTH AS DATE) AS cutoff FROM dim_date
)
SELECT d.full_date, d.month_start, c.char_code, f.rate_value
FROM fact_rate f
JOIN dim_date d ON f.rate_date_key = d.date_key
JOIN dim_currency c ON f.currency_key = c.currency_key
CROSS JOIN p
WHERE d.full_date >= p.cutoff
