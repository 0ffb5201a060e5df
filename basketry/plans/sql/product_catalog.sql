q AS (SELECT * FROM cat)
SELECT * FROM q
