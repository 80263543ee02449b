SELECT player_name, CAST(count(DISTINCT player_id) AS BIGINT) AS players
FROM players GROUP BY 1 HAVING count(DISTINCT player_id) > 1
