SELECT b.player_id, CAST(count(*) AS BIGINT) AS box_rows, min(b."day") AS first_day, max(b."day") AS last_day
FROM box b
WHERE b."day" IN (SELECT "day" FROM complete_days)
  AND b.player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
GROUP BY 1
