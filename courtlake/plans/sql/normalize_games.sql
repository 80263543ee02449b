-- The games table: one row per distinct raw game-log row (landed_at ignored).
SELECT
    TRY_CAST(TEAM_ID AS INTEGER) AS team_id,
    TEAM_NAME AS team_name,
    TEAM_ABBREVIATION AS team_abbreviation,
    TRY_CAST(trunc(TRY_CAST(GAME_ID AS DOUBLE)) AS INTEGER) AS game_id,
    strftime(make_timestamp((GAME_DATE // 1000) * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS game_date,
    MATCHUP AS matchup,
    TRY_CAST(trunc(PTS) AS INTEGER) AS team_pts,
    CASE WHEN WL = 'W' THEN 1 ELSE 0 END AS win,
    (SELECT c.game_type FROM season_calendar c
      WHERE CAST(make_timestamp((GAME_DATE // 1000) * 1000000) AS DATE) BETWEEN c.start_date AND c.end_date
      ORDER BY c.rule_order LIMIT 1) AS game_type,
    NOT coalesce(contains(MATCHUP, '@'), false) AS home_game,
    CAST(strptime("day", '%Y%m%d') AS DATE) AS "day"
FROM (
    SELECT DISTINCT SEASON_ID, TEAM_ID, TEAM_ABBREVIATION, TEAM_NAME, GAME_ID, GAME_DATE, MATCHUP, WL,
           "MIN", PTS, FG_PCT, PLUS_MINUS, "day"
    FROM game_log
) AS raw_games
