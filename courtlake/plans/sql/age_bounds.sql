SELECT min(age) AS min_age, max(age) AS max_age FROM usage WHERE game_date IS NOT NULL
