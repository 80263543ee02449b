SELECT country, CAST(count(*) AS BIGINT) AS rows FROM usage
WHERE game_date IS NOT NULL AND age BETWEEN 20 AND 40 AND country IS NOT NULL GROUP BY country
