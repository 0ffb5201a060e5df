SELECT order_id, product_id, add_to_cart_order, reordered, units, unit_price,
       promo_code, 'prior' AS source FROM order_lines_prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered, units, unit_price,
       promo_code, 'train' AS source FROM order_lines_train
