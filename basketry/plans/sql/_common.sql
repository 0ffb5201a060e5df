orders_d AS (
  SELECT DISTINCT order_id, user_id, order_dow, order_hour_of_day,
         days_since_prior_order
  FROM shop_orders
),
lines_all AS (
  SELECT order_id, product_id FROM order_lines_prior
  UNION ALL
  SELECT order_id, product_id FROM order_lines_train
),
bl AS (
  SELECT l.order_id AS basket_id, l.product_id, o.user_id AS client_id,
         o.order_hour_of_day AS purchase_hour, o.order_dow AS purchase_day
  FROM lines_all l LEFT JOIN orders_d o ON l.order_id = o.order_id
),
cat AS (
  SELECT p.product_id, p.product_name, a.aisle AS category, d.department
  FROM (SELECT DISTINCT product_id, product_name, aisle_id, department_id
        FROM products) p
  LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
  LEFT JOIN departments d ON p.department_id = d.department_id
),
gap AS (
  SELECT user_id AS client, avg(days_since_prior_order) AS avg_last_days
  FROM orders_d
  WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_dow IS NOT NULL
    AND order_hour_of_day IS NOT NULL AND days_since_prior_order IS NOT NULL
  GROUP BY user_id
),
ocount AS (
  SELECT user_id AS client, count(DISTINCT order_id) AS orders
  FROM orders_d WHERE user_id IS NOT NULL GROUP BY user_id
),
items AS (
  SELECT client_id AS client, count(*) AS products
  FROM bl WHERE client_id IS NOT NULL GROUP BY client_id
),
activity AS (
  SELECT client_id AS client, purchase_hour,
         count(DISTINCT basket_id) AS basket_by_hour,
         count(product_id) AS product_by_hour
  FROM bl WHERE client_id IS NOT NULL GROUP BY client_id, purchase_hour
),
typical AS (
  SELECT client, purchase_hour AS typical_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY basket_by_hour DESC,
             product_by_hour DESC, purchase_hour ASC NULLS LAST) AS rn
    FROM activity) WHERE rn = 1
),
weekdays AS (
  SELECT client_id AS client,
         count(*) FILTER (WHERE purchase_day = 0) AS saturday,
         count(*) FILTER (WHERE purchase_day = 1) AS sunday,
         count(*) FILTER (WHERE purchase_day = 2) AS monday,
         count(*) FILTER (WHERE purchase_day = 3) AS tuesday,
         count(*) FILTER (WHERE purchase_day = 4) AS wednesday,
         count(*) FILTER (WHERE purchase_day = 5) AS thursday,
         count(*) FILTER (WHERE purchase_day = 6) AS friday
  FROM bl WHERE client_id IS NOT NULL GROUP BY client_id
),
profile AS (
  SELECT g.client, g.avg_last_days, c.orders, i.products, w.saturday, w.sunday,
         w.monday, w.tuesday, w.wednesday, w.thursday, w.friday, t.typical_hour
  FROM gap g
  LEFT JOIN ocount c ON g.client = c.client
  LEFT JOIN items i ON g.client = i.client
  LEFT JOIN weekdays w ON g.client = w.client
  LEFT JOIN typical t ON g.client = t.client
),
rollup AS (
  SELECT basket_id, count(product_id) AS products, any_value(client_id) AS client_id,
         any_value(purchase_hour) AS hour, any_value(purchase_day) AS day
  FROM bl GROUP BY basket_id
),
purchases AS (
  SELECT product_id, count(*) AS purchases FROM lines_all
  WHERE product_id IS NOT NULL GROUP BY product_id
),
rfm_in AS (
  SELECT client, avg_last_days, orders, products,
         coalesce(products, 0) AS monetary_input FROM profile
),
rfm_sorted AS (
  SELECT list_sort(list(avg_last_days)) AS r, list_sort(list(orders)) AS f,
         list_sort(list(monetary_input)) AS m, count(*) AS n FROM rfm_in
),
rfm_splits AS (
  SELECT DISTINCT 'r' AS c, r[greatest(1, CAST(ceil(CAST(i AS DOUBLE) / 10 * n) AS BIGINT))] AS s
  FROM rfm_sorted, (SELECT range AS i FROM range(1, 10))
  UNION
  SELECT DISTINCT 'f', CAST(f[greatest(1, CAST(ceil(CAST(i AS DOUBLE) / 10 * n) AS BIGINT))] AS DOUBLE)
  FROM rfm_sorted, (SELECT range AS i FROM range(1, 10))
  UNION
  SELECT DISTINCT 'm', CAST(m[greatest(1, CAST(ceil(CAST(i AS DOUBLE) / 10 * n) AS BIGINT))] AS DOUBLE)
  FROM rfm_sorted, (SELECT range AS i FROM range(1, 10))
),
deciles AS (
  SELECT client, avg_last_days, orders, products,
         CAST((SELECT count(*) FROM rfm_splits WHERE c = 'r' AND s <= avg_last_days) AS DOUBLE) AS recency,
         CAST((SELECT count(*) FROM rfm_splits WHERE c = 'f' AND s <= orders) AS DOUBLE) AS frequency,
         CAST((SELECT count(*) FROM rfm_splits WHERE c = 'm' AND s <= monetary_input) AS DOUBLE) AS monetary
  FROM rfm_in
),
fixed_seg AS (
  SELECT client, recency, frequency, monetary,
         CAST(floor((frequency + monetary) / 5) AS INTEGER) AS segment FROM deciles
),
seg_orders AS (
  SELECT o.order_id, o.user_id AS client_id, s.segment
  FROM orders_d o JOIN fixed_seg s ON o.user_id = s.client
),
transactions AS (
  SELECT l.order_id AS basket_id,
         coalesce(list_sort(list(DISTINCT c.product_name) FILTER (WHERE c.product_name IS NOT NULL)), []) AS items,
         count(l.product_id) AS k, so.client_id, so.segment
  FROM lines_all l JOIN seg_orders so ON l.order_id = so.order_id
  LEFT JOIN cat c ON l.product_id = c.product_id
  GROUP BY l.order_id, so.client_id, so.segment
)
