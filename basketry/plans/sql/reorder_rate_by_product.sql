q AS (
  SELECT product_id, count(*) AS lines,
         CAST(sum(CASE WHEN reordered = 1 THEN 1 ELSE 0 END) AS BIGINT) AS reordered_lines
  FROM (SELECT product_id, reordered FROM order_lines_prior
        UNION ALL SELECT product_id, reordered FROM order_lines_train)
  WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT q.product_id, c.product_name, q.lines, q.reordered_lines,
       q.reordered_lines / q.lines AS reorder_rate
FROM q LEFT JOIN cat c ON q.product_id = c.product_id
