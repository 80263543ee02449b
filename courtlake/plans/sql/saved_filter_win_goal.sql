WITH tagged AS (SELECT * FROM saved_rows WHERE win = 1 AND game_type = 'Regular Season'),
w AS (SELECT state_id, count(DISTINCT game_id) AS wins FROM tagged GROUP BY state_id)
SELECT s.state_id, CAST(coalesce(w.wins, 0) AS BIGINT) AS wins, CAST(45 AS INTEGER) AS goal,
       coalesce(w.wins, 0) / 45.0 AS progress
FROM filter_states s LEFT JOIN w ON s.state_id = w.state_id
