-- Primary and unique key values held by two or more rows, per table and key.
SELECT 'rate_docs' AS table_name, 'doc_id' AS key_name, coalesce(CAST(doc_id AS VARCHAR), '') AS key_value,
       CAST(count(*) AS BIGINT) AS n FROM rate_docs GROUP BY doc_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_rates', 'rate_date,char_code', coalesce(strftime(rate_date, '%Y-%m-%d'), '') || '|' || coalesce(char_code, ''),
       count(*) FROM raw_rates GROUP BY rate_date, char_code HAVING count(*) > 1
UNION ALL
SELECT 'stg_rates', 'rate_date,char_code', coalesce(strftime(rate_date, '%Y-%m-%d'), '') || '|' || coalesce(char_code, ''),
       count(*) FROM stg_rates GROUP BY rate_date, char_code HAVING count(*) > 1
UNION ALL
SELECT 'ods_rates', 'rate_date,char_code', coalesce(strftime(rate_date, '%Y-%m-%d'), '') || '|' || coalesce(char_code, ''),
       count(*) FROM ods_rates GROUP BY rate_date, char_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_currency', 'currency_key', coalesce(CAST(currency_key AS VARCHAR), ''), count(*)
FROM dim_currency GROUP BY currency_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_currency', 'char_code', coalesce(char_code, ''), count(*)
FROM dim_currency GROUP BY char_code HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'date_key', coalesce(CAST(date_key AS VARCHAR), ''), count(*)
FROM dim_date GROUP BY date_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'full_date', coalesce(strftime(full_date, '%Y-%m-%d'), ''), count(*)
FROM dim_date GROUP BY full_date HAVING count(*) > 1
UNION ALL
SELECT 'fact_rate', 'rate_date_key,currency_key',
       coalesce(CAST(rate_date_key AS VARCHAR), '') || '|' || coalesce(CAST(currency_key AS VARCHAR), ''), count(*)
FROM fact_rate GROUP BY rate_date_key, currency_key HAVING count(*) > 1
UNION ALL
SELECT 'rate_alerts', 'alert_id', coalesce(CAST(alert_id AS VARCHAR), ''), count(*)
FROM rate_alerts GROUP BY alert_id HAVING count(*) > 1
UNION ALL
SELECT 'rate_alerts', 'rate_date,char_code', coalesce(strftime(rate_date, '%Y-%m-%d'), '') || '|' || coalesce(char_code, ''),
       count(*) FROM rate_alerts GROUP BY rate_date, char_code HAVING count(*) > 1
UNION ALL
SELECT 'top_rates', 'month_start,char_code', coalesce(strftime(month_start, '%Y-%m-%d'), '') || '|' || coalesce(char_code, ''),
       count(*) FROM top_rates GROUP BY month_start, char_code HAVING count(*) > 1
