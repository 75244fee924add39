-- Every fact row with its storage month (yyyyMM of the date key).
SELECT rate_date_key, currency_key, rate_value, load_ts, CAST(rate_date_key // 100 AS INTEGER) AS month_key
FROM fact_rate
