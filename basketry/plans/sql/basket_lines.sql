q AS (SELECT * FROM bl)
SELECT * FROM q
