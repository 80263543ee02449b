SELECT game_type, CAST(count(*) AS BIGINT) AS rows FROM usage
WHERE game_date IS NOT NULL AND game_type IS NOT NULL GROUP BY game_type
