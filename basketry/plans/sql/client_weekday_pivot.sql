q AS (SELECT * FROM weekdays)
SELECT * FROM q
