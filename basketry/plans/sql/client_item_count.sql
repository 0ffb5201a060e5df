q AS (SELECT * FROM items)
SELECT * FROM q
