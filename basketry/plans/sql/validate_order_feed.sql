q AS (
  SELECT order_id, user_id,
         CASE WHEN user_id IS NULL THEN 'no_user'
              WHEN order_dow IS NULL OR order_dow < 0 OR order_dow > 6 THEN 'bad_dow'
              WHEN order_hour_of_day IS NULL OR order_hour_of_day < 0
                   OR order_hour_of_day > 23 THEN 'bad_hour'
              WHEN days_since_prior_order < 0 THEN 'bad_gap' END AS reason
  FROM (SELECT DISTINCT * FROM shop_orders))
SELECT * FROM q WHERE reason IS NOT NULL
