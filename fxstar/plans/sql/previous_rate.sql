-- Every stored rate with the previous stored rate of its currency.
SELECT f.rate_date_key, c.char_code, f.rate_value,
       lag(f.rate_value) OVER (PARTITION BY c.char_code ORDER BY f.rate_date_key) AS prev_rate
FROM fact_rate f
JOIN dim_currency c ON f.currency_key = c.currency_key
