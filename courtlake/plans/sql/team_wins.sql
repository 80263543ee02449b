SELECT team_name, CAST(count(DISTINCT game_id) AS BIGINT) AS wins
FROM filtered
WHERE win = 1 AND game_type IN ('Regular Season', 'Playoffs') AND team_name IS NOT NULL
GROUP BY team_name ORDER BY wins DESC, team_name LIMIT 5
