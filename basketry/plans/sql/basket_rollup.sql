q AS (SELECT * FROM rollup)
SELECT * FROM q
