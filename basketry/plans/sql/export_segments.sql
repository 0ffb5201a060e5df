q AS (
  SELECT s.client, p.avg_last_days, p.orders, p.products, s.recency, s.frequency,
         s.monetary, s.segment AS prediction
  FROM fixed_seg s JOIN profile p ON s.client = p.client)
SELECT * FROM q
