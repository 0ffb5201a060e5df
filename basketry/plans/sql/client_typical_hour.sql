q AS (SELECT * FROM typical)
SELECT * FROM q
