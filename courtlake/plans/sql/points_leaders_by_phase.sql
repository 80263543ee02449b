SELECT game_type, player_name, avg_pts FROM (
    SELECT game_type, player_name, avg(pts) AS avg_pts,
           row_number() OVER (PARTITION BY game_type ORDER BY avg(pts) DESC, player_name) AS rn
    FROM filtered WHERE pts IS NOT NULL AND game_type IS NOT NULL
    GROUP BY game_type, player_name
) WHERE rn <= 5
