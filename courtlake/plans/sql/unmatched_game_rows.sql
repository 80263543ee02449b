SELECT b."day", b.game_id, b.team_id, b.player_id, CAST(count(*) AS BIGINT) AS box_rows
FROM box b
WHERE b."day" IN (SELECT "day" FROM complete_days)
  AND b.player_id IN (SELECT player_id FROM players)
  AND NOT EXISTS (
      SELECT 1 FROM games g WHERE g."day" = b."day" AND g.game_id = b.game_id AND g.team_id = b.team_id
  )
GROUP BY 1, 2, 3, 4
