WITH took_part AS (
    SELECT team_id, game_id, player_id FROM usage WHERE game_id IS NOT NULL AND team_id IS NOT NULL AND pts IS NOT NULL GROUP BY ALL
),
won AS (SELECT DISTINCT team_id, game_id FROM usage WHERE pts IS NOT NULL AND win = 1),
pairs AS (
    SELECT DISTINCT a.team_id, a.player_id, b.player_id AS mate_id
    FROM took_part a JOIN took_part b ON a.team_id = b.team_id AND a.game_id = b.game_id AND a.player_id < b.player_id
),
shared AS (
    SELECT p.team_id, p.player_id, p.mate_id, t.game_id, count(*) AS present
    FROM pairs p JOIN took_part t ON t.team_id = p.team_id AND t.player_id IN (p.player_id, p.mate_id)
    GROUP BY ALL
)
SELECT s.team_id, player_id, mate_id, count(*) FILTER (present = 2) AS games, count(w.game_id) FILTER (present = 2) AS wins,
       count(*) FILTER (present = 1) AS apart_games, count(w.game_id) FILTER (present = 1) AS apart_wins
FROM shared s LEFT JOIN won w ON s.team_id = w.team_id AND s.game_id = w.game_id
GROUP BY ALL
