q AS (SELECT products AS products_by_basket FROM rollup),
s AS (
  SELECT 'products_by_basket' AS "column", CAST(products_by_basket AS DOUBLE) AS x FROM q
)
SELECT "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.25 AS DOUBLE) * count(x)) AS BIGINT))] AS p25,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.5 AS DOUBLE) * count(x)) AS BIGINT))] AS p50,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.75 AS DOUBLE) * count(x)) AS BIGINT))] AS p75,
       max(x) AS max
FROM s GROUP BY "column"
