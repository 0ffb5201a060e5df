q AS (SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank,
             product_id, purchases FROM purchases)
SELECT q.rank, q.product_id, q.purchases, c.product_name, c.category, c.department
FROM q LEFT JOIN cat c ON q.product_id = c.product_id WHERE q.rank <= 10 ORDER BY q.rank
