SELECT home_game, CAST(count(*) AS BIGINT) AS rows FROM usage
WHERE game_date IS NOT NULL AND home_game IS NOT NULL GROUP BY home_game
