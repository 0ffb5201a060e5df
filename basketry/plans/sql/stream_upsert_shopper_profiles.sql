q AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY updated_at DESC, change_seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM profile_changes))
SELECT user_id, sex, age, occupation, postcode, home_store_id, updated_at
FROM q WHERE rn = 1 AND op <> 'delete'
