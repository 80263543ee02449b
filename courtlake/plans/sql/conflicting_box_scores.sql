SELECT game_id, player_id, CAST(count(*) AS BIGINT) AS versions, min(pts) AS min_pts, max(pts) AS max_pts
FROM box GROUP BY 1, 2 HAVING count(*) > 1
