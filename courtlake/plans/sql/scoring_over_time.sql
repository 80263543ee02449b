-- Mean points per day, week and month between 2024-10-01 and 2025-06-30, every interval listed.
SELECT unit, CAST(bucket AS DATE) AS bucket, count(pts) AS "rows", avg(pts) AS avg_pts
FROM (
    SELECT unit, unnest(generate_series(date_trunc(unit, DATE '2024-10-01'), DATE '2025-06-30', step)) AS bucket
    FROM (VALUES ('day', INTERVAL 1 DAY), ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH)) AS units (unit, step)
)
LEFT JOIN filtered ON date_trunc(unit, CAST(left(game_date, 10) AS DATE)) = bucket
    AND left(game_date, 10) BETWEEN '2024-10-01' AND '2025-06-30' AND pts IS NOT NULL
GROUP BY ALL
