-- The box-score table: one row per distinct raw box-score row (landed_at ignored).
SELECT
    TRY_CAST(trunc(TRY_CAST(GAME_ID AS DOUBLE)) AS INTEGER) AS game_id,
    TRY_CAST(TEAM_ID AS INTEGER) AS team_id,
    TRY_CAST(PLAYER_ID AS INTEGER) AS player_id,
    "MIN" AS "min",
    TRY_CAST(trunc(REB) AS INTEGER) AS reb,
    TRY_CAST(trunc(AST) AS INTEGER) AS ast,
    TRY_CAST(trunc(STL) AS INTEGER) AS stl,
    TRY_CAST(trunc(BLK) AS INTEGER) AS blk,
    TRY_CAST(trunc(PTS) AS INTEGER) AS pts,
    CAST(strptime("day", '%Y%m%d') AS DATE) AS "day"
FROM (
    SELECT DISTINCT GAME_ID, TEAM_ID, TEAM_ABBREVIATION, PLAYER_ID, PLAYER_NAME, START_POSITION, COMMENT, "MIN",
           FGM, FGA, REB, AST, STL, BLK, "TO", PF, PTS, PLUS_MINUS, "day"
    FROM box_scores
) AS raw_box
