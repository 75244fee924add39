-- Runs of days with no stored rate between consecutive stored days of a currency.
WITH r AS (
  SELECT c.char_code, CAST(strptime(CAST(f.rate_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
  FROM fact_rate f JOIN dim_currency c ON f.currency_key = c.currency_key
), l AS (
  SELECT char_code, d, lag(d) OVER (PARTITION BY char_code ORDER BY d) AS p FROM r
)
SELECT char_code, CAST(p + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(d - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', p, d) - 1 AS INTEGER) AS gap_days
FROM l WHERE p IS NOT NULL AND date_diff('day', p, d) > 1
