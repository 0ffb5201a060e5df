q AS (SELECT * FROM profile)
SELECT * FROM q
