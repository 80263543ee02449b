SELECT 'game_log' AS table_name, 'GAME_ID' AS column_name, count(*) AS rows, count(*) - count(GAME_ID) AS null_rows,
       count(*) > 0 AND count(GAME_ID) = 0 AS failed FROM game_log
UNION ALL SELECT 'game_log', 'TEAM_ID', count(*), count(*) - count(TEAM_ID), count(*) > 0 AND count(TEAM_ID) = 0 FROM game_log
UNION ALL SELECT 'game_log', 'GAME_DATE', count(*), count(*) - count(GAME_DATE), count(*) > 0 AND count(GAME_DATE) = 0 FROM game_log
UNION ALL SELECT 'box_scores', 'GAME_ID', count(*), count(*) - count(GAME_ID), count(*) > 0 AND count(GAME_ID) = 0 FROM box_scores
UNION ALL SELECT 'box_scores', 'TEAM_ID', count(*), count(*) - count(TEAM_ID), count(*) > 0 AND count(TEAM_ID) = 0 FROM box_scores
UNION ALL SELECT 'box_scores', 'PLAYER_ID', count(*), count(*) - count(PLAYER_ID), count(*) > 0 AND count(PLAYER_ID) = 0 FROM box_scores
UNION ALL SELECT 'player_profiles', 'PERSON_ID', count(*), count(*) - count(PERSON_ID), count(*) > 0 AND count(PERSON_ID) = 0 FROM player_profiles
UNION ALL SELECT 'active_roster', 'id', count(*), count(*) - count(id), count(*) > 0 AND count(id) = 0 FROM active_roster
