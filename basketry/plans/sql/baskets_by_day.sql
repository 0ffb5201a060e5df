q AS (SELECT day, count(*) AS baskets FROM rollup GROUP BY day)
SELECT * FROM q ORDER BY baskets DESC, day ASC NULLS LAST
