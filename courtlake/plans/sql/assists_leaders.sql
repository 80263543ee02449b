SELECT player_name, avg(ast) AS avg_ast
FROM filtered WHERE pts IS NOT NULL AND player_name IS NOT NULL
GROUP BY player_name ORDER BY avg_ast DESC NULLS LAST, player_name LIMIT 5
