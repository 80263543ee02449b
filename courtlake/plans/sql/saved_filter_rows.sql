SELECT s.state_id, u.*
FROM usage u JOIN filter_states s
  ON u.game_date IS NOT NULL
 AND u.age BETWEEN s.age_min AND s.age_max
 AND u.season_exp BETWEEN s.exp_min AND s.exp_max
 AND (s.team_names IS NULL OR len(s.team_names) = 0 OR list_contains(s.team_names, u.team_name))
 AND (s.game_types IS NULL OR len(s.game_types) = 0 OR list_contains(s.game_types, u.game_type))
 AND (s.home_game IS NULL OR len(s.home_game) = 0 OR list_contains(s.home_game, u.home_game))
 AND (s.player_names IS NULL OR len(s.player_names) = 0 OR list_contains(s.player_names, u.player_name))
 AND (s.heights IS NULL OR len(s.heights) = 0 OR list_contains(s.heights, u.height))
 AND (s.countries IS NULL OR len(s.countries) = 0 OR list_contains(s.countries, u.country))
 AND (s.period_start IS NULL OR CAST(strptime(u.game_date, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP)
      >= CAST(timezone('UTC', s.period_start) AS TIMESTAMP))
 AND (s.period_end IS NULL OR CAST(strptime(u.game_date, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP)
      <= CAST(timezone('UTC', s.period_end) AS TIMESTAMP))
