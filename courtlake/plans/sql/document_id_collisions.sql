SELECT concat_ws('_', CAST(game_id AS VARCHAR), CAST(player_id AS VARCHAR)) AS doc_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT coalesce(CAST(game_id AS VARCHAR), '<null>') || '|' ||
                           coalesce(CAST(player_id AS VARCHAR), '<null>')) AS BIGINT) AS pairs
FROM usage GROUP BY 1 HAVING count(*) > 1
