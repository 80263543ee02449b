-- One row per document id; the row built from the latest-landed box-score row wins.
WITH box_landed AS (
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
        CAST(strptime("day", '%Y%m%d') AS DATE) AS "day",
        landed_at
    FROM (
        SELECT GAME_ID, TEAM_ID, TEAM_ABBREVIATION, PLAYER_ID, PLAYER_NAME, START_POSITION, COMMENT, "MIN",
               FGM, FGA, REB, AST, STL, BLK, "TO", PF, PTS, PLUS_MINUS, "day", max(landed_at) AS landed_at
        FROM box_scores
        GROUP BY ALL
    ) AS raw_box
),
rows_ AS (
    SELECT b.game_id, g.game_date, g.game_type, g.matchup, g.team_id, g.team_abbreviation, g.team_name,
           g.home_game, g.team_pts, g.win, b.player_id, p.player_name, p.position, b.pts, b.ast, b.reb, b.stl,
           b.blk, b."min", p.age, p.height, p.weight, p.country, p.season_exp, b."day",
           concat_ws('_', CAST(b.game_id AS VARCHAR), CAST(b.player_id AS VARCHAR)) AS doc_id,
           b.landed_at
    FROM box_landed b
    JOIN players p ON b.player_id = p.player_id
    LEFT JOIN games g ON b."day" = g."day" AND b.game_id = g.game_id AND b.team_id = g.team_id
    WHERE b."day" IN (SELECT "day" FROM complete_days)
)
SELECT * EXCLUDE (landed_at) FROM rows_
QUALIFY row_number() OVER (
    PARTITION BY doc_id
    ORDER BY landed_at DESC, game_id DESC NULLS LAST, game_date DESC NULLS LAST, game_type DESC NULLS LAST,
             matchup DESC NULLS LAST, team_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST,
             team_name DESC NULLS LAST, home_game DESC NULLS LAST, team_pts DESC NULLS LAST, win DESC NULLS LAST,
             player_id DESC NULLS LAST, player_name DESC NULLS LAST, position DESC NULLS LAST,
             pts DESC NULLS LAST, ast DESC NULLS LAST, reb DESC NULLS LAST, stl DESC NULLS LAST,
             blk DESC NULLS LAST, "min" DESC NULLS LAST, age DESC NULLS LAST, height DESC NULLS LAST,
             weight DESC NULLS LAST, country DESC NULLS LAST, season_exp DESC NULLS LAST, "day" DESC NULLS LAST
) = 1
