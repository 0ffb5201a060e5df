q AS (SELECT hour, count(*) AS baskets FROM rollup GROUP BY hour)
SELECT * FROM q ORDER BY baskets DESC, hour ASC NULLS LAST
