WITH w AS (
    SELECT home_game, count(DISTINCT game_id) AS wins FROM filtered
    WHERE win = 1 AND home_game IS NOT NULL GROUP BY home_game
)
SELECT home_game, CAST(wins AS BIGINT) AS wins, 100.0 * wins / sum(wins) OVER () AS pct FROM w
