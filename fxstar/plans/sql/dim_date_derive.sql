-- One calendar row per distinct operational rate date.
SELECT CAST(year(rate_date) * 10000 + month(rate_date) * 100 + day(rate_date) AS INTEGER) AS date_key,
       rate_date AS full_date, CAST(date_trunc('month', rate_date) AS DATE) AS month_start,
       CAST(year(rate_date) AS INTEGER) AS year_num, CAST(month(rate_date) AS INTEGER) AS month_num
FROM (SELECT DISTINCT rate_date FROM ods_rates WHERE rate_date IS NOT NULL)
