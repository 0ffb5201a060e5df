q AS (SELECT * FROM deciles)
SELECT * FROM q
