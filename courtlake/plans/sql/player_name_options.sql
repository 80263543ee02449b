SELECT player_name, CAST(count(*) AS BIGINT) AS rows FROM usage
WHERE game_date IS NOT NULL AND player_name IS NOT NULL GROUP BY player_name
