q AS (SELECT * FROM gap)
SELECT * FROM q
