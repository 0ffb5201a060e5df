q AS (
  SELECT 'lines' AS table_name, (SELECT count(*) FROM bl) AS row_count
  UNION ALL SELECT 'clients', (SELECT count(*) FROM profile)
  UNION ALL SELECT 'catalog', (SELECT count(*) FROM cat))
SELECT * FROM q
