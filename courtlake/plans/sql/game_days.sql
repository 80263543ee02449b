SELECT CAST(strptime("day", '%Y%m%d') AS DATE) AS "day", CAST(count(DISTINCT GAME_ID) AS BIGINT) AS games
FROM game_log GROUP BY 1 ORDER BY 1
