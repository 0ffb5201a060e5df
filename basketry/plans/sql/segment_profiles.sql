q AS (
  SELECT s.segment, 'avg_last_days' AS "column", CAST(p.avg_last_days AS DOUBLE) AS x FROM fixed_seg s JOIN profile p ON s.client = p.client
  UNION ALL
  SELECT s.segment, 'orders' AS "column", CAST(p.orders AS DOUBLE) AS x FROM fixed_seg s JOIN profile p ON s.client = p.client
  UNION ALL
  SELECT s.segment, 'products' AS "column", CAST(p.products AS DOUBLE) AS x FROM fixed_seg s JOIN profile p ON s.client = p.client
  UNION ALL
  SELECT s.segment, 'recency' AS "column", CAST(s.recency AS DOUBLE) AS x FROM fixed_seg s JOIN profile p ON s.client = p.client
  UNION ALL
  SELECT s.segment, 'frequency' AS "column", CAST(s.frequency AS DOUBLE) AS x FROM fixed_seg s JOIN profile p ON s.client = p.client
  UNION ALL
  SELECT s.segment, 'monetary' AS "column", CAST(s.monetary AS DOUBLE) AS x FROM fixed_seg s JOIN profile p ON s.client = p.client
)
SELECT segment, "column", count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.25 AS DOUBLE) * count(x)) AS BIGINT))] AS p25, list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.5 AS DOUBLE) * count(x)) AS BIGINT))] AS p50, list_sort(list(x) FILTER (WHERE x IS NOT NULL))[greatest(1, CAST(ceil(CAST(0.75 AS DOUBLE) * count(x)) AS BIGINT))] AS p75, max(x) AS max
FROM q GROUP BY segment, "column"
