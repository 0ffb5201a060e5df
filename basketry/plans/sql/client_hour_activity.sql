q AS (SELECT * FROM activity)
SELECT * FROM q
