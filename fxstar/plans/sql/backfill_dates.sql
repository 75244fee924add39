-- Calendar days from the first raw rate date to the last requested date
-- that have no raw rate.
WITH p AS (
  SELECT (SELECT min(rate_date) FROM raw_rates) AS lo, (SELECT max(rate_date) FROM rate_docs) AS hi
), w AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS rate_date
  FROM p
)
SELECT rate_date FROM w WHERE rate_date NOT IN (SELECT rate_date FROM raw_rates WHERE rate_date IS NOT NULL)
