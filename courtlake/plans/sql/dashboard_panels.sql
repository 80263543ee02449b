WITH pl AS (
    SELECT player_name, avg(pts) AS v FROM filtered WHERE pts IS NOT NULL GROUP BY 1 ORDER BY v DESC, 1 LIMIT 5
), al AS (
    SELECT player_name, avg(ast) AS v FROM filtered WHERE pts IS NOT NULL GROUP BY 1
    ORDER BY v DESC NULLS LAST, 1 LIMIT 5
), rl AS (
    SELECT player_name, avg(reb) AS v FROM filtered WHERE pts IS NOT NULL GROUP BY 1
    ORDER BY v DESC NULLS LAST, 1 LIMIT 5
), me AS (
    SELECT player_name, max(season_exp) AS v FROM filtered GROUP BY 1 ORDER BY v DESC NULLS LAST, 1 LIMIT 5
), cr AS (
    SELECT country, player_id FROM filtered WHERE player_id IS NOT NULL AND country IS NOT NULL
), ct AS (
    SELECT country, count(DISTINCT player_id) AS v FROM cr GROUP BY 1 ORDER BY v DESC, 1 LIMIT 5
), co AS (
    SELECT count(DISTINCT player_id) AS v, count(*) AS n FROM cr WHERE country NOT IN (SELECT country FROM ct)
), hw AS (
    SELECT home_game, count(DISTINCT game_id) AS v FROM filtered WHERE win = 1 AND home_game IS NOT NULL GROUP BY 1
), tw AS (
    SELECT team_name, count(DISTINCT game_id) AS v FROM filtered
    WHERE win = 1 AND game_type IN ('Regular Season', 'Playoffs') AND team_name IS NOT NULL
    GROUP BY 1 ORDER BY v DESC, 1 LIMIT 5
), pm_rows AS (
    SELECT player_name, pts, CAST(date_trunc('month', CAST(left(game_date, 10) AS DATE)) AS DATE) AS month
    FROM filtered WHERE pts IS NOT NULL AND player_name IN (SELECT player_name FROM pl)
), pm_span AS (SELECT min(month) AS lo, max(month) AS hi FROM pm_rows
), pm AS (
    SELECT pl.player_name, CAST(m AS DATE) AS month,
           (SELECT avg(r.pts) FROM pm_rows r WHERE r.player_name = pl.player_name AND r.month = CAST(m AS DATE)) AS v
    FROM pl, pm_span, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS t(m)
), wg AS (
    SELECT count(DISTINCT game_id) AS v FROM filtered WHERE win = 1 AND game_type = 'Regular Season'
)
SELECT 'points_leaders' AS panel, player_name AS label, false AS is_other, CAST(NULL AS DATE) AS month,
       CAST(v AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS extra FROM pl
UNION ALL SELECT 'assists_leaders', player_name, false, NULL, v, NULL FROM al
UNION ALL SELECT 'rebounds_leaders', player_name, false, NULL, v, NULL FROM rl
UNION ALL SELECT 'most_experienced', player_name, false, NULL, v, NULL FROM me
UNION ALL SELECT 'players_by_country', country, false, NULL, v, NULL FROM ct
UNION ALL SELECT 'players_by_country', NULL, true, NULL, v, NULL FROM co WHERE n > 0
UNION ALL SELECT 'home_away_wins', CASE WHEN home_game THEN 'true' ELSE 'false' END, false, NULL, v,
                 100.0 * v / sum(v) OVER () FROM hw
UNION ALL SELECT 'team_wins', team_name, false, NULL, v, NULL FROM tw
UNION ALL SELECT 'points_by_month', player_name, false, month, v, NULL FROM pm
UNION ALL SELECT 'win_goal', NULL, false, NULL, v, v / 45.0 FROM wg
