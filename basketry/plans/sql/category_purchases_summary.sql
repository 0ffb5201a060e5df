q AS (SELECT c.category, CAST(sum(p.purchases) AS BIGINT) AS purchases_by_category FROM purchases p LEFT JOIN cat c ON p.product_id = c.product_id GROUP BY c.category),
s AS (
  SELECT 'purchases_by_category' AS "column", CAST(purchases_by_category AS DOUBLE) AS x FROM q
)
SELECT "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.25 AS DOUBLE) * count(x)) AS BIGINT))] AS p25,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.5 AS DOUBLE) * count(x)) AS BIGINT))] AS p50,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.75 AS DOUBLE) * count(x)) AS BIGINT))] AS p75,
       max(x) AS max, CAST(NULL AS VARCHAR) AS text_min, CAST(NULL AS VARCHAR) AS text_max
FROM s GROUP BY "column"
UNION ALL
SELECT 'category' AS "column", count(category) AS n, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       min(category) AS text_min, max(category) AS text_max FROM q
