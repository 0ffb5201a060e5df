q AS (SELECT segment, count(*) AS clients FROM fixed_seg GROUP BY segment)
SELECT * FROM q ORDER BY clients DESC, segment
