-- Keys missing from staging, extra in staging, or different in a business column.
SELECT coalesce(r.rate_date, s.rate_date) AS rate_date, coalesce(r.char_code, s.char_code) AS char_code,
       CASE WHEN s.rate_date IS NULL THEN 'missing_in_staging'
            WHEN r.rate_date IS NULL THEN 'extra_in_staging'
            ELSE 'different' END AS status,
       r.value AS raw_value, s.value AS stg_value
FROM raw_rates r FULL OUTER JOIN stg_rates s ON r.rate_date = s.rate_date AND r.char_code = s.char_code
WHERE r.rate_date IS NULL OR s.rate_date IS NULL
   OR r.val_id IS DISTINCT FROM s.val_id OR r.num_code IS DISTINCT FROM s.num_code
   OR r.nominal IS DISTINCT FROM s.nominal OR r.name IS DISTINCT FROM s.name OR r.value IS DISTINCT FROM s.value
