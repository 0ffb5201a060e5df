q AS (SELECT c.category, CAST(sum(p.purchases) AS BIGINT) AS purchases_by_category
      FROM purchases p LEFT JOIN cat c ON p.product_id = c.product_id GROUP BY c.category)
SELECT CAST(row_number() OVER (ORDER BY purchases_by_category DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, purchases_by_category
FROM q ORDER BY rank LIMIT 10
