SELECT player_id, max(player_name) AS player_name, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       CAST(count(DISTINCT CASE WHEN pts IS NOT NULL THEN game_id END) AS BIGINT) AS played
FROM filtered GROUP BY player_id
