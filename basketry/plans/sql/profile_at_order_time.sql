SELECT o.order_id, o.user_id, f.v.change_seq, f.v.sex, f.v.age, f.v.occupation, f.v.postcode, f.v.home_store_id
FROM (SELECT DISTINCT order_id, user_id, placed_at FROM shop_orders) o
LEFT JOIN (
  SELECT o.order_id, max_by(c, (c.updated_at, c.change_seq)) AS v
  FROM (SELECT DISTINCT order_id, user_id, placed_at FROM shop_orders) o
  JOIN profile_changes c ON o.user_id = c.user_id AND c.updated_at <= o.placed_at
  GROUP BY o.order_id) f ON o.order_id = f.order_id AND f.v.op <> 'delete'
