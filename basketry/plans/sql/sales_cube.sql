WITH lines AS (
    SELECT order_id, product_id, units, unit_price FROM order_lines_prior
    UNION ALL
    SELECT order_id, product_id, units, unit_price FROM order_lines_train
), placed AS (
    SELECT DISTINCT order_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, store_id FROM shop_orders
), sold AS (
    SELECT DISTINCT p.product_id, d.department FROM products p LEFT JOIN departments d USING (department_id)
)
SELECT month, store_id, department,
       GROUPING(month) = 1 AS all_months, GROUPING(store_id) = 1 AS all_stores,
       GROUPING(department) = 1 AS all_departments,
       count(DISTINCT order_id) AS baskets, count(*) AS lines, CAST(sum(units) AS BIGINT) AS units,
       sum(units * coalesce(unit_price, 0)) AS revenue
FROM lines LEFT JOIN placed USING (order_id) LEFT JOIN sold USING (product_id)
GROUP BY CUBE (month, store_id, department)
