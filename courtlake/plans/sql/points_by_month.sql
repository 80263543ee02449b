WITH rows_ AS (
    SELECT player_name, pts, CAST(date_trunc('month', CAST(left(game_date, 10) AS DATE)) AS DATE) AS month
    FROM filtered WHERE pts IS NOT NULL
),
top AS (
    SELECT player_name FROM rows_ GROUP BY player_name
    ORDER BY avg(pts) DESC, player_name LIMIT 5
),
chosen AS (SELECT * FROM rows_ WHERE player_name IN (SELECT player_name FROM top)),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM chosen),
months AS (
    SELECT CAST(m AS DATE) AS month FROM span, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS t(m)
),
grid AS (SELECT top.player_name, months.month FROM top, months)
SELECT grid.player_name, grid.month, avg(chosen.pts) AS avg_pts
FROM grid LEFT JOIN chosen ON grid.player_name = chosen.player_name AND grid.month = chosen.month
GROUP BY grid.player_name, grid.month
