SELECT player_name, max(season_exp) AS season_exp
FROM filtered WHERE player_name IS NOT NULL
GROUP BY player_name ORDER BY season_exp DESC NULLS LAST, player_name LIMIT 5
