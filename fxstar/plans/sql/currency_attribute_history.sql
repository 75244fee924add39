-- Each change of a currency's num_code, val_id, name or nominal between
-- consecutive stored days of the operational store.
WITH l AS (
  SELECT char_code, rate_date, num_code, val_id, name, CAST(nominal AS VARCHAR) AS nominal,
         lag(num_code) OVER w AS p_num_code, lag(val_id) OVER w AS p_val_id, lag(name) OVER w AS p_name,
         CAST(lag(nominal) OVER w AS VARCHAR) AS p_nominal, row_number() OVER w AS rn
  FROM ods_rates
  WINDOW w AS (PARTITION BY char_code ORDER BY rate_date)
)
SELECT char_code, rate_date AS changed_on, 'num_code' AS attribute, p_num_code AS old_value, num_code AS new_value
FROM l WHERE rn > 1 AND p_num_code IS DISTINCT FROM num_code
UNION ALL
SELECT char_code, rate_date, 'val_id', p_val_id, val_id FROM l WHERE rn > 1 AND p_val_id IS DISTINCT FROM val_id
UNION ALL
SELECT char_code, rate_date, 'name', p_name, name FROM l WHERE rn > 1 AND p_name IS DISTINCT FROM name
UNION ALL
SELECT char_code, rate_date, 'nominal', p_nominal, nominal FROM l WHERE rn > 1 AND p_nominal IS DISTINCT FROM nominal
