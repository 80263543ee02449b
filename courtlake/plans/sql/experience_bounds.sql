SELECT min(season_exp) AS min_exp, max(season_exp) AS max_exp FROM usage
WHERE game_date IS NOT NULL AND age BETWEEN 20 AND 40
