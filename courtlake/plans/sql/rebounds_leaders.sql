SELECT player_name, avg(reb) AS avg_reb
FROM filtered WHERE pts IS NOT NULL AND player_name IS NOT NULL
GROUP BY player_name ORDER BY avg_reb DESC NULLS LAST, player_name LIMIT 5
