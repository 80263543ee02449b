WITH latest AS (
    SELECT * FROM player_profiles
    QUALIFY row_number() OVER (PARTITION BY PERSON_ID ORDER BY fetched_at DESC) = 1
), flagged AS (
    SELECT PERSON_ID AS player_id, BIRTHDATE AS birthdate, WEIGHT AS weight,
           BIRTHDATE IS NOT NULL AND NOT coalesce(
               regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND TRY_CAST(replace(BIRTHDATE, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false) AS bad_birthdate,
           WEIGHT IS NOT NULL AND TRY_CAST(WEIGHT AS DOUBLE) IS NULL AS bad_weight
    FROM latest
)
SELECT * FROM flagged WHERE bad_birthdate OR bad_weight
