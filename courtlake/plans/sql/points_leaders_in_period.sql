SELECT player_name, avg(pts) AS avg_pts
FROM filtered
WHERE pts IS NOT NULL
  AND CAST(strptime(game_date, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP)
      BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-31 23:59:59.999'
GROUP BY player_name ORDER BY avg_pts DESC, player_name LIMIT 5
