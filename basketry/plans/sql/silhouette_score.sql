q AS (SELECT * FROM fixed_seg),
d AS (
  SELECT a.client, a.segment AS own, b.segment AS other,
         sum(power(a.recency - b.recency, 2) + power(a.frequency - b.frequency, 2)
             + power(a.monetary - b.monetary, 2)) AS total, count(*) AS cnt
  FROM q a JOIN q b ON a.client <> b.client
  GROUP BY a.client, a.segment, b.segment
),
ab AS (
  SELECT client, max(CASE WHEN own = other THEN total / cnt END) AS a,
         min(CASE WHEN own <> other THEN total / cnt END) AS b
  FROM d GROUP BY client
)
SELECT avg(CASE WHEN ab.a IS NULL THEN 0.0 WHEN ab.a < ab.b THEN 1 - ab.a / ab.b
                WHEN ab.a > ab.b THEN ab.b / ab.a - 1 ELSE 0.0 END) AS silhouette
FROM q LEFT JOIN ab ON q.client = ab.client
