-- The last-landed box score of each player and game, with the mean over five games.
SELECT game_id, player_id, player_name, "day", pts,
       avg(pts) OVER (PARTITION BY player_id ORDER BY "day", game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_last_5
FROM (
    SELECT game_id, player_id, player_name, "day", pts FROM (
        SELECT TRY_CAST(trunc(TRY_CAST(b.GAME_ID AS DOUBLE)) AS INTEGER) AS game_id, p.player_id, p.player_name, b.landed_at,
               CAST(strptime(b."day", '%Y%m%d') AS DATE) AS "day", TRY_CAST(trunc(b.PTS) AS INTEGER) AS pts
        FROM box_scores b JOIN players p ON b.PLAYER_ID = p.player_id
        WHERE b."day" IN (SELECT g."day" FROM game_log g)
    )
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY landed_at DESC, "day" DESC, pts DESC NULLS LAST) = 1
)
WHERE game_id IS NOT NULL AND pts IS NOT NULL
