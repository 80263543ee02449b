SELECT team_name, CAST(count(*) AS BIGINT) AS rows FROM usage
WHERE game_date IS NOT NULL AND team_name IS NOT NULL GROUP BY team_name
