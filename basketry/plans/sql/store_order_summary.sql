q AS (
  SELECT o.store_id, count(*) AS orders, count(l.n) AS baskets,
         CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines
  FROM (SELECT DISTINCT order_id, store_id FROM shop_orders) o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM lines_all GROUP BY order_id) l
    ON o.order_id = l.order_id
  GROUP BY o.store_id)
SELECT q.store_id, s.store_name, s.city, s.store_format, q.orders, q.baskets, q.lines,
       CASE WHEN q.baskets > 0 THEN q.lines / q.baskets END AS lines_per_basket
FROM q LEFT JOIN stores s ON q.store_id = s.store_id
