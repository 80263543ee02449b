WITH g AS (
    SELECT DISTINCT TEAM_ID, TEAM_NAME, GAME_ID, GAME_DATE, WL FROM game_log
), typed AS (
    SELECT TRY_CAST(TEAM_ID AS INTEGER) AS team_id, TEAM_NAME AS team_name,
           TRY_CAST(trunc(TRY_CAST(GAME_ID AS DOUBLE)) AS INTEGER) AS game_id, WL AS wl,
           (SELECT c.game_type FROM season_calendar c
             WHERE CAST(make_timestamp((GAME_DATE // 1000) * 1000000) AS DATE) BETWEEN c.start_date AND c.end_date
             ORDER BY c.rule_order LIMIT 1) AS game_type
    FROM g
), agg AS (
    SELECT team_id, min(trim(team_name)) AS team_name, count(DISTINCT game_id) AS games,
           count(DISTINCT CASE WHEN wl = 'W' THEN game_id END) AS wins,
           count(DISTINCT CASE WHEN wl = 'L' THEN game_id END) AS losses
    FROM typed WHERE game_type = 'Regular Season' GROUP BY 1
)
SELECT team_id, team_name, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins,
       CAST(losses AS BIGINT) AS losses,
       CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_pct
FROM agg
