q AS (SELECT department, count(product_id) AS products_by_department FROM cat GROUP BY department)
SELECT CAST(row_number() OVER (ORDER BY products_by_department DESC, department ASC NULLS LAST) AS INTEGER) AS rank,
       department, products_by_department
FROM q ORDER BY rank LIMIT 5
