q AS (SELECT user_id AS client, avg(order_hour_of_day) AS avg_hour
      FROM orders_d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM q
