WITH g AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, CAST(strptime("day", '%Y%m%d') AS DATE) AS "day",
           count(*) AS game_rows
    FROM game_log GROUP BY 1, 2
), b AS (
    SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, CAST(strptime("day", '%Y%m%d') AS DATE) AS "day",
           count(*) AS box_rows
    FROM box_scores GROUP BY 1, 2
)
SELECT coalesce(g.landing_date, b.landing_date) AS landing_date, coalesce(g."day", b."day") AS "day",
       CAST(coalesce(g.game_rows, 0) AS BIGINT) AS game_rows, CAST(coalesce(b.box_rows, 0) AS BIGINT) AS box_rows
FROM g FULL OUTER JOIN b ON g.landing_date = b.landing_date AND g."day" = b."day"
