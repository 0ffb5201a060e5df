WITH line_values AS (
  SELECT order_id, coalesce(units * CAST(round(unit_price * 100) AS BIGINT), 0) AS cents FROM order_lines_prior
  UNION ALL
  SELECT order_id, coalesce(units * CAST(round(unit_price * 100) AS BIGINT), 0) FROM order_lines_train
),
baskets AS (
  SELECT o.order_id, o.store_id, CAST(sum(l.cents) AS BIGINT) AS value_cents
  FROM (SELECT DISTINCT order_id, store_id FROM shop_orders) o JOIN line_values l ON o.order_id = l.order_id
  GROUP BY o.order_id, o.store_id
),
stores_sorted AS (SELECT store_id, list_sort(list(value_cents)) AS v, count(*) AS n FROM baskets GROUP BY store_id),
quartiles AS (
  SELECT store_id, v[CAST(ceil(0.25 * n) AS BIGINT)] AS p25, v[CAST(ceil(0.75 * n) AS BIGINT)] AS p75 FROM stores_sorted
)
SELECT b.order_id, b.store_id, b.value_cents, q.p25, q.p75
FROM baskets b JOIN quartiles q ON b.store_id IS NOT DISTINCT FROM q.store_id
WHERE b.value_cents > q.p75 + 1.5 * (q.p75 - q.p25) OR b.value_cents < q.p25 - 1.5 * (q.p75 - q.p25)
