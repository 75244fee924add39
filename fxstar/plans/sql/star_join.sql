-- Each stored rate with its date, month and currency (inner joins).
SELECT d.full_date, d.month_start, c.char_code, c.name, c.nominal, f.rate_value
FROM fact_rate f
JOIN dim_date d ON f.rate_date_key = d.date_key
JOIN dim_currency c ON f.currency_key = c.currency_key
