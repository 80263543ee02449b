SELECT team_name, player_name, avg_pts FROM (
    SELECT team_name, player_name, avg(pts) AS avg_pts,
           row_number() OVER (PARTITION BY team_name ORDER BY avg(pts) DESC, player_name) AS rn
    FROM filtered WHERE pts IS NOT NULL AND team_name IS NOT NULL
    GROUP BY team_name, player_name
) WHERE rn <= 5
