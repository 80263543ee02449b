WITH rows_ AS (
    SELECT country, player_id FROM filtered WHERE player_id IS NOT NULL AND country IS NOT NULL
),
top AS (
    SELECT country, count(DISTINCT player_id) AS players FROM rows_
    GROUP BY country ORDER BY players DESC, country LIMIT 5
),
rest AS (
    SELECT count(DISTINCT player_id) AS players, count(*) AS n
    FROM rows_ WHERE country NOT IN (SELECT country FROM top)
)
SELECT country, false AS is_other, CAST(players AS BIGINT) AS players FROM top
UNION ALL
SELECT NULL AS country, true AS is_other, CAST(players AS BIGINT) FROM rest WHERE n > 0
