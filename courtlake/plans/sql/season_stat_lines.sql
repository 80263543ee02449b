SELECT player_id, game_type, max(player_name) AS player_name, count(DISTINCT game_id) AS games,
       count(DISTINCT CASE WHEN win = 1 THEN game_id END) AS wins,
       avg(pts) AS avg_pts, avg(ast) AS avg_ast, avg(reb) AS avg_reb, avg(stl) AS avg_stl, avg(blk) AS avg_blk
FROM usage WHERE pts IS NOT NULL GROUP BY player_id, game_type
