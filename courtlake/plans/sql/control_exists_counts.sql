SELECT control, field, CAST(n AS BIGINT) AS exists_rows, CAST((SELECT count(*) FROM filtered) - n AS BIGINT) AS missing_rows
FROM (
    SELECT 0 AS control, 'team_name' AS field, count(team_name) AS n FROM filtered
    UNION ALL SELECT 1, 'game_type', count(game_type) FROM filtered
    UNION ALL SELECT 2, 'home_game', count(home_game) FROM filtered
    UNION ALL SELECT 3, 'player_name', count(player_name) FROM filtered
    UNION ALL SELECT 5, 'height', count(height) FROM filtered
    UNION ALL SELECT 6, 'country', count(country) FROM filtered
)
