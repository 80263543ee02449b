-- The player-per-game table over the relations games, box and players.
SELECT b.game_id, g.game_date, g.game_type, g.matchup, g.team_id, g.team_abbreviation, g.team_name, g.home_game,
       g.team_pts, g.win, b.player_id, p.player_name, p.position, b.pts, b.ast, b.reb, b.stl, b.blk, b."min",
       p.age, p.height, p.weight, p.country, p.season_exp, b."day"
FROM box b
JOIN players p ON b.player_id = p.player_id
LEFT JOIN games g ON b."day" = g."day" AND b.game_id = g.game_id AND b.team_id = g.team_id
WHERE b."day" IN (SELECT "day" FROM complete_days)
