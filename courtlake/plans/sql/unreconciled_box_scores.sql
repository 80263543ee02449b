SELECT GAME_ID, TEAM_ID, team_pts, count(PLAYER_ID) AS players, sum(CASE WHEN PLAYER_ID IS NOT NULL THEN coalesce(pts, 0) END) AS box_pts
FROM (
    SELECT GAME_ID, TEAM_ID, PTS AS team_pts FROM game_log
    QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY landed_at DESC, PTS DESC NULLS LAST) = 1
)
LEFT JOIN (
    SELECT GAME_ID, TEAM_ID, PLAYER_ID, PTS AS pts FROM box_scores
    QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID, PLAYER_ID ORDER BY landed_at DESC, PTS DESC NULLS LAST) = 1
) USING (GAME_ID, TEAM_ID)
GROUP BY ALL
HAVING box_pts IS DISTINCT FROM team_pts OR team_pts IS NULL
