SELECT state_id, player_name, avg_pts FROM (
    SELECT state_id, player_name, avg(pts) AS avg_pts,
           row_number() OVER (PARTITION BY state_id ORDER BY avg(pts) DESC, player_name) AS rn
    FROM saved_rows WHERE pts IS NOT NULL
    GROUP BY state_id, player_name
) WHERE rn <= 5
