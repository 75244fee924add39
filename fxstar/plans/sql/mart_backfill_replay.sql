-- Daily mart refreshes for the seven days ending on the star's latest
-- calendar day, replayed: months before the first run's cutoff keep their
-- rows; a later month holds its top-5 ranks stamped with midnight UTC of the
-- last run whose cutoff is at or before it.
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(max(full_date) - INTERVAL 6 DAY AS TIMESTAMP),
                                     CAST(max(full_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS a
  FROM dim_date
), runs AS (
  SELECT a, CAST(date_trunc('month', a) - INTERVAL 4 MONTH AS DATE) AS cutoff FROM days
), p AS (
  SELECT min(cutoff) AS first_cutoff FROM runs
), s AS (
  SELECT d.month_start, c.char_code, f.rate_value
  FROM fact_rate f
  JOIN dim_date d ON f.rate_date_key = d.date_key
  JOIN dim_currency c ON f.currency_key = c.currency_key
  WHERE d.full_date >= (SELECT first_cutoff FROM p)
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
)
SELECT t.month_start, t.char_code, t.avg_rate, t.rank_in_month, t.refreshed_at
FROM top_rates t WHERE t.month_start < (SELECT first_cutoff FROM p)
UNION ALL
SELECT r.month_start, r.char_code, r.avg_rate, r.rank_in_month,
       (SELECT CAST(max(a) AS TIMESTAMP) AT TIME ZONE 'UTC' FROM runs WHERE runs.cutoff <= r.month_start) AS refreshed_at
FROM r WHERE r.rank_in_month <= 5
