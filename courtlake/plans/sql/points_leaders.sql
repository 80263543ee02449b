SELECT player_name, avg(pts) AS avg_pts
FROM filtered WHERE pts IS NOT NULL AND player_name IS NOT NULL
GROUP BY player_name ORDER BY avg_pts DESC NULLS LAST, player_name LIMIT 5
