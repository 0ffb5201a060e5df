q AS (SELECT * FROM transactions)
SELECT * FROM q
