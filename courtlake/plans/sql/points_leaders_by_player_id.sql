SELECT player_id, max(player_name) AS player_name, avg(pts) AS avg_pts
FROM filtered WHERE pts IS NOT NULL
GROUP BY player_id ORDER BY avg_pts DESC, player_id LIMIT 5
