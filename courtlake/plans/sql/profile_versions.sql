-- Every fetch in order, then those that open a version.
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version,
       CASE WHEN lead(valid_from) OVER w IS NOT NULL THEN lead(valid_from) OVER w
            WHEN player_id NOT IN (SELECT PERSON_ID FROM later_profiles) THEN (SELECT min(fetched_at) FROM later_profiles) END AS valid_to
FROM (
    SELECT *, lag(held) OVER (PARTITION BY player_id ORDER BY snapshot, valid_from) AS held_before
    FROM (
        SELECT *, {'a': player_name, 'b': country, 'c': height, 'd': weight, 'e': season_exp, 'f': position, 'g': team_id, 'h': team_name} AS held
        FROM (
            SELECT DISTINCT snapshot, fetched_at AS valid_from,
                   TRY_CAST(PERSON_ID AS INTEGER) AS player_id, concat_ws(' ', FIRST_NAME, LAST_NAME) AS player_name, COUNTRY AS country,
                   HEIGHT AS height, TRY_CAST(trunc(TRY_CAST(WEIGHT AS DOUBLE)) AS INTEGER) AS weight,
                   TRY_CAST(trunc(SEASON_EXP) AS INTEGER) AS season_exp, POSITION AS position,
                   TRY_CAST(TEAM_ID AS INTEGER) AS team_id, concat_ws(' ', TEAM_CITY, TEAM_NAME) AS team_name,
                   CASE WHEN regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN TRY_CAST(left(BIRTHDATE, 10) AS DATE) END AS born
            FROM (SELECT *, 0 AS snapshot FROM player_profiles UNION ALL BY NAME SELECT *, 1 AS snapshot FROM later_profiles)
        )
    )
)
WHERE held_before IS NULL OR held IS DISTINCT FROM held_before
WINDOW w AS (PARTITION BY player_id ORDER BY snapshot, valid_from)
