SELECT order_id, store_id, placed_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(placed_at)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT order_id, store_id, placed_at, ingested_at FROM shop_orders
      WHERE ingested_at > placed_at + INTERVAL 48 HOURS)
