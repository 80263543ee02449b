SELECT DISTINCT CAST(strptime("day", '%Y%m%d') AS DATE) AS "day" FROM game_log
INTERSECT
SELECT DISTINCT CAST(strptime("day", '%Y%m%d') AS DATE) FROM box_scores
