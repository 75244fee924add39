-- Stored alerts whose values no longer match the stored facts and their
-- previous stored rate.
WITH p AS (
  SELECT f.rate_date_key, c.char_code, f.rate_value,
         lag(f.rate_value) OVER (PARTITION BY c.char_code ORDER BY f.rate_date_key) AS prev_rate
  FROM fact_rate f
  JOIN dim_currency c ON f.currency_key = c.currency_key
), cur AS (
  SELECT d.full_date AS rate_date, p.char_code, p.rate_value AS current_new, p.prev_rate AS current_prev
  FROM p JOIN dim_date d ON p.rate_date_key = d.date_key
), j AS (
  SELECT a.*, cur.current_new, cur.current_prev, cur.char_code IS NOT NULL AS has_c
  FROM rate_alerts a LEFT JOIN cur ON a.rate_date = cur.rate_date AND a.char_code = cur.char_code
), s AS (
  SELECT *, CASE WHEN NOT has_c THEN 'fact_missing'
                 WHEN new_value IS DISTINCT FROM current_new THEN 'new_value_changed'
                 WHEN prev_value IS DISTINCT FROM current_prev THEN 'prev_value_changed'
                 WHEN NOT coalesce(current_prev > 0 AND current_new * 100 >= current_prev * 105, false)
                   THEN 'no_longer_a_rise' END AS status
  FROM j
)
SELECT alert_id, rate_date, char_code, status, prev_value AS stored_prev, current_prev,
       new_value AS stored_new, current_new
FROM s WHERE status IS NOT NULL
