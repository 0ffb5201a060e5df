SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, store_id, payment_method, placed_at, ingested_at
FROM shop_orders
