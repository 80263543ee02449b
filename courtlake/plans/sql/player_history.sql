-- Versions of player profiles: a row per player whenever one of eight values differs from the fetch before.
SELECT player_id, version, player_name, country, height, weight, season_exp, position, team_id, team_name, valid_from, valid_to
FROM versions
