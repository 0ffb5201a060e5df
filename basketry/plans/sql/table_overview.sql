q AS (
  SELECT 'lines' AS table_name, (SELECT count(*) FROM bl) AS row_count,
         ['basket_id', 'product_id', 'client_id', 'purchase_hour', 'purchase_day'] AS columns
  UNION ALL
  SELECT 'clients', (SELECT count(*) FROM profile),
         ['client', 'avg_last_days', 'orders', 'products', 'saturday', 'sunday',
          'monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'typical_hour']
  UNION ALL
  SELECT 'catalog', (SELECT count(*) FROM cat),
         ['product_id', 'product_name', 'category', 'department'])
SELECT * FROM q
