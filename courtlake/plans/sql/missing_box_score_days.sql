SELECT CAST(strptime("day", '%Y%m%d') AS DATE) AS "day", CAST(count(DISTINCT GAME_ID) AS BIGINT) AS games
FROM game_log
WHERE "day" NOT IN (SELECT DISTINCT "day" FROM box_scores)
GROUP BY 1
