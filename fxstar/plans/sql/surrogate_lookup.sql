-- Operational rows resolved to fact keys; unmatched rows are dropped.
SELECT d.date_key AS rate_date_key, c.currency_key, o.value AS rate_value
FROM ods_rates o
JOIN dim_date d ON d.date_key = CAST(year(o.rate_date) * 10000 + month(o.rate_date) * 100 + day(o.rate_date) AS INTEGER)
JOIN dim_currency c ON c.char_code = o.char_code
