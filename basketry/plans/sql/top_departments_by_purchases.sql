q AS (SELECT c.department, CAST(sum(p.purchases) AS BIGINT) AS purchases_by_department
      FROM purchases p LEFT JOIN cat c ON p.product_id = c.product_id GROUP BY c.department)
SELECT CAST(row_number() OVER (ORDER BY purchases_by_department DESC, department ASC NULLS LAST) AS INTEGER) AS rank,
       department, purchases_by_department
FROM q ORDER BY rank LIMIT 10
