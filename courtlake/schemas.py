"""Declared schemas of the raw inputs and the lake tables.

Raw field names are upper case, as the stats service sends them; lake
bookkeeping columns (``day``, ``landed_at``, ``fetched_at``) are lower case.
Raw schemas are always declared, never inferred: inference costs a pass over
the data and silently changes types from one landing to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_GAME_LOG = T.StructType(
    [
        T.StructField("SEASON_ID", T.StringType()),
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("TEAM_ABBREVIATION", T.StringType()),
        T.StructField("TEAM_NAME", T.StringType()),
        T.StructField("GAME_ID", T.StringType()),
        T.StructField("GAME_DATE", T.LongType()),
        T.StructField("MATCHUP", T.StringType()),
        T.StructField("WL", T.StringType()),
        T.StructField("MIN", T.LongType()),
        T.StructField("PTS", T.DoubleType()),
        T.StructField("FG_PCT", T.DoubleType()),
        T.StructField("PLUS_MINUS", T.DoubleType()),
        T.StructField("day", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RAW_BOX_SCORES = T.StructType(
    [
        T.StructField("GAME_ID", T.StringType()),
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("TEAM_ABBREVIATION", T.StringType()),
        T.StructField("PLAYER_ID", T.LongType()),
        T.StructField("PLAYER_NAME", T.StringType()),
        T.StructField("START_POSITION", T.StringType()),
        T.StructField("COMMENT", T.StringType()),
        T.StructField("MIN", T.StringType()),
        T.StructField("FGM", T.DoubleType()),
        T.StructField("FGA", T.DoubleType()),
        T.StructField("REB", T.DoubleType()),
        T.StructField("AST", T.DoubleType()),
        T.StructField("STL", T.DoubleType()),
        T.StructField("BLK", T.DoubleType()),
        T.StructField("TO", T.DoubleType()),
        T.StructField("PF", T.DoubleType()),
        T.StructField("PTS", T.DoubleType()),
        T.StructField("PLUS_MINUS", T.DoubleType()),
        T.StructField("day", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RAW_PLAYER_PROFILES = T.StructType(
    [
        T.StructField("PERSON_ID", T.LongType()),
        T.StructField("FIRST_NAME", T.StringType()),
        T.StructField("LAST_NAME", T.StringType()),
        T.StructField("DISPLAY_FIRST_LAST", T.StringType()),
        T.StructField("BIRTHDATE", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("HEIGHT", T.StringType()),
        T.StructField("WEIGHT", T.StringType()),
        T.StructField("SEASON_EXP", T.DoubleType()),
        T.StructField("JERSEY", T.StringType()),
        T.StructField("POSITION", T.StringType()),
        T.StructField("ROSTERSTATUS", T.StringType()),
        T.StructField("TEAM_ID", T.LongType()),
        T.StructField("TEAM_CITY", T.StringType()),
        T.StructField("TEAM_NAME", T.StringType()),
        T.StructField("TEAM_ABBREVIATION", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ACTIVE_ROSTER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

# Key fields that must be readable under the declared schemas. A field whose
# key differs in case from the declaration reads as all NULL, so a column that
# is entirely NULL signals a schema mismatch rather than bad data.
RAW_KEY_FIELDS = {
    "game_log": ("GAME_ID", "TEAM_ID", "GAME_DATE"),
    "box_scores": ("GAME_ID", "TEAM_ID", "PLAYER_ID"),
    "player_profiles": ("PERSON_ID",),
    "active_roster": ("id",),
}

RAW_SCHEMAS = {
    "game_log": RAW_GAME_LOG,
    "box_scores": RAW_BOX_SCORES,
    "player_profiles": RAW_PLAYER_PROFILES,
    "later_profiles": RAW_PLAYER_PROFILES,
    "active_roster": ACTIVE_ROSTER,
}

GAMES_COLUMNS = (
    "team_id",
    "team_name",
    "team_abbreviation",
    "game_id",
    "game_date",
    "matchup",
    "team_pts",
    "win",
    "game_type",
    "home_game",
    "day",
)

BOX_SCORES_COLUMNS = ("game_id", "team_id", "player_id", "min", "reb", "ast", "stl", "blk", "pts", "day")

PLAYERS_COLUMNS = (
    "player_id",
    "player_name",
    "country",
    "height",
    "weight",
    "season_exp",
    "position",
    "team_id",
    "team_name",
    "age",
)

# Columns of the player-per-game table, in output order; ``day`` is the
# partition column of the lake copy.
PLAYER_GAMES_COLUMNS = (
    "game_id",
    "game_date",
    "game_type",
    "matchup",
    "team_id",
    "team_abbreviation",
    "team_name",
    "home_game",
    "team_pts",
    "win",
    "player_id",
    "player_name",
    "position",
    "pts",
    "ast",
    "reb",
    "stl",
    "blk",
    "min",
    "age",
    "height",
    "weight",
    "country",
    "season_exp",
    "day",
)

# The nine columns of the player-per-game table that come from the games side.
GAME_SIDE_COLUMNS = (
    "game_date",
    "game_type",
    "matchup",
    "team_id",
    "team_abbreviation",
    "team_name",
    "home_game",
    "team_pts",
    "win",
)

SERVING_COLUMNS = PLAYER_GAMES_COLUMNS + ("doc_id",)
