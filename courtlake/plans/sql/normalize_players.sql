-- The players table: the latest profile fetch per player; ages on 2025-06-07.
SELECT
    TRY_CAST(PERSON_ID AS INTEGER) AS player_id,
    concat_ws(' ', FIRST_NAME, LAST_NAME) AS player_name,
    COUNTRY AS country,
    HEIGHT AS height,
    TRY_CAST(trunc(TRY_CAST(WEIGHT AS DOUBLE)) AS INTEGER) AS weight,
    TRY_CAST(trunc(SEASON_EXP) AS INTEGER) AS season_exp,
    POSITION AS position,
    TRY_CAST(TEAM_ID AS INTEGER) AS team_id,
    concat_ws(' ', TEAM_CITY, TEAM_NAME) AS team_name,
    CASE WHEN regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(date_sub('month', TRY_CAST(left(BIRTHDATE, 10) AS DATE), DATE '2025-06-07') // 12 AS INTEGER)
    END AS age
FROM (
    SELECT * FROM player_profiles
    QUALIFY row_number() OVER (PARTITION BY PERSON_ID ORDER BY fetched_at DESC) = 1
) AS latest_profiles
