q AS (SELECT * FROM fixed_seg)
SELECT * FROM q
