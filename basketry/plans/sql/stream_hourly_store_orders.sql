SELECT store_id, date_trunc('hour', placed_at) AS window_start, count(*) AS orders
FROM (SELECT DISTINCT order_id, store_id, placed_at, ingested_at FROM shop_orders
      WHERE NOT (ingested_at > placed_at + INTERVAL 48 HOURS))
GROUP BY store_id, date_trunc('hour', placed_at)
