-- The player-per-game table with the latest version that began by the day of the game, or else the first.
SELECT b.game_id, g.game_date, g.game_type, g.matchup, g.team_id, g.team_abbreviation, g.team_name, g.home_game,
       g.team_pts, g.win, b.player_id, v.player_name, v.position, b.pts, b.ast, b.reb, b.stl, b.blk, b."min",
       CAST(date_sub('month', v.born, b."day") // 12 AS INTEGER) AS age, v.height, v.weight, v.country, v.season_exp, b."day", v.version
FROM box b
JOIN versions v ON b.player_id = v.player_id AND v.version = (
    SELECT coalesce(max(u.version) FILTER (CAST(u.valid_from AT TIME ZONE 'UTC' AS DATE) <= b."day"), 1) FROM versions u WHERE u.player_id = b.player_id)
LEFT JOIN games g ON b."day" = g."day" AND b.game_id = g.game_id AND b.team_id = g.team_id
WHERE b."day" IN (SELECT "day" FROM complete_days)
