q AS (
  SELECT s.segment, b.product_id, count(*) AS purchases
  FROM bl b JOIN fixed_seg s ON b.client_id = s.client
  WHERE b.product_id IS NOT NULL GROUP BY s.segment, b.product_id),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY segment
                 ORDER BY purchases DESC, product_id) AS INTEGER) AS rank FROM q)
SELECT r.segment, r.rank, r.product_id, r.purchases, c.product_name
FROM r LEFT JOIN cat c ON r.product_id = c.product_id WHERE r.rank <= 10
ORDER BY r.segment, r.rank
