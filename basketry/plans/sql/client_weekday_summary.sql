q AS (SELECT * FROM profile),
s AS (
  SELECT 'orders' AS "column", CAST(orders AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'saturday' AS "column", CAST(saturday AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'sunday' AS "column", CAST(sunday AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'monday' AS "column", CAST(monday AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'tuesday' AS "column", CAST(tuesday AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'wednesday' AS "column", CAST(wednesday AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'thursday' AS "column", CAST(thursday AS DOUBLE) AS x FROM q
  UNION ALL
  SELECT 'friday' AS "column", CAST(friday AS DOUBLE) AS x FROM q
)
SELECT "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.25 AS DOUBLE) * count(x)) AS BIGINT))] AS p25,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.5 AS DOUBLE) * count(x)) AS BIGINT))] AS p50,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.75 AS DOUBLE) * count(x)) AS BIGINT))] AS p75,
       max(x) AS max
FROM s GROUP BY "column"
