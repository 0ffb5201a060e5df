q AS (SELECT * FROM ocount)
SELECT * FROM q
