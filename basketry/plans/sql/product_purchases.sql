q AS (SELECT * FROM purchases)
SELECT * FROM q
