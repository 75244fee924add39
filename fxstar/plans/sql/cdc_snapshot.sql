-- Every raw row as a snapshot-read image: days since 1970-01-01, doubles and
-- ISO-8601 UTC text with six fraction digits.
SELECT 'r' AS op, CAST(rate_date - DATE '1970-01-01' AS INTEGER) AS rate_date, val_id, num_code, char_code,
       nominal, name, CAST(value AS DOUBLE) AS value,
       strftime(load_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS load_ts
FROM raw_rates
