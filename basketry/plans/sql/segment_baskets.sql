q AS (SELECT * FROM transactions WHERE segment = 1)
SELECT * FROM q ORDER BY k DESC, basket_id
