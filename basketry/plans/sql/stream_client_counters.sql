q AS (SELECT o.client, o.orders, coalesce(i.products, 0) AS products
      FROM ocount o LEFT JOIN items i ON o.client = i.client)
SELECT * FROM q
