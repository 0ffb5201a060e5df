q AS (SELECT segment, count(*) AS baskets, count(DISTINCT client_id) AS clients,
             CAST(sum(k) AS BIGINT) AS lines FROM transactions GROUP BY segment)
SELECT * FROM q
