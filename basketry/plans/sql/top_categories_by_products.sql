q AS (SELECT category, count(product_id) AS products_by_category FROM cat GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY products_by_category DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, products_by_category
FROM q ORDER BY rank LIMIT 5
