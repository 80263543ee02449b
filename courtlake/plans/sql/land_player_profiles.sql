SELECT * FROM player_profiles
QUALIFY row_number() OVER (PARTITION BY PERSON_ID ORDER BY fetched_at DESC) = 1
