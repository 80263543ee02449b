SELECT CAST(count(DISTINCT game_id) AS BIGINT) AS wins, CAST(45 AS INTEGER) AS goal,
       count(DISTINCT game_id) / 45.0 AS progress
FROM filtered WHERE win = 1 AND game_type = 'Regular Season'
