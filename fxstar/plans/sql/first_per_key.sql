-- Attributes of each currency from its earliest operational row.
SELECT char_code, num_code, val_id, name, nominal
FROM (SELECT *, row_number() OVER (PARTITION BY char_code ORDER BY rate_date) AS rn FROM ods_rates)
WHERE rn = 1
