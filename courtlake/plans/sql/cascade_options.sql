WITH base AS (SELECT * FROM usage WHERE game_date IS NOT NULL),
aged AS (SELECT * FROM base WHERE age BETWEEN 20 AND 40)
SELECT 0 AS control, team_name AS value, count(*) AS rows FROM base WHERE team_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 1, game_type, count(*) FROM base WHERE game_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 2, CASE WHEN home_game THEN 'true' ELSE 'false' END, count(*) FROM base
          WHERE home_game IS NOT NULL GROUP BY 2
UNION ALL SELECT 3, player_name, count(*) FROM base WHERE player_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 5, height, count(*) FROM aged WHERE height IS NOT NULL GROUP BY 2
UNION ALL SELECT 6, country, count(*) FROM aged WHERE country IS NOT NULL GROUP BY 2
