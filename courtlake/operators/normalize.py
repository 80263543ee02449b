"""Normalisers: raw game logs, box scores and profiles to typed lake tables.

Each normaliser is a single projection over all days at once (one plan per
table, not one per day folder), preceded by exact de-duplication of the raw
rows. The season calendar is applied as a CASE expression, which keeps the
phase lookup inside the generated code of the scan stage instead of a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.operators.rows import distinct_rows, latest_per_key, settle_repeats

# The season calendar in rule order: (game_type, first day, last day), both
# days inclusive. The first matching rule wins; dates outside all rules get no
# phase. These are the dates of the 2024-25 season.
DEFAULT_CALENDAR: tuple[tuple[str, dt.date, dt.date], ...] = (
    ("NBA Cup", dt.date(2024, 12, 17), dt.date(2024, 12, 17)),
    ("All Star Game", dt.date(2025, 2, 14), dt.date(2025, 2, 16)),
    ("Play-In", dt.date(2025, 4, 15), dt.date(2025, 4, 18)),
    ("Playoffs", dt.date(2025, 4, 19), dt.date(2025, 6, 30)),
    ("Preseason", dt.date(2024, 10, 4), dt.date(2024, 10, 21)),
    ("Regular Season", dt.date(2024, 10, 22), dt.date(2025, 4, 13)),
)

# Raw box scores that are equal in every column are equal in these.
BOX_SCORE_KEYS = ("GAME_ID", "PLAYER_ID")

# A calendar is a handful of date rules. It is read to the driver and turned
# into one expression, so its size is checked against this bound first.
MAX_CALENDAR_RULES = 512


def calendar_rules(calendar: DataFrame, max_rules: int = MAX_CALENDAR_RULES) -> list[tuple[str, dt.date, dt.date]]:
    """Read a ``(rule_order, game_type, start_date, end_date)`` table as ordered rules."""
    rows = (
        calendar.select("rule_order", "game_type", "start_date", "end_date")
        .orderBy("rule_order")
        .limit(max_rules + 1)
        .collect()
    )
    if len(rows) > max_rules:
        raise ValueError(f"season calendar has more than {max_rules} rules")
    return [(r.game_type, r.start_date, r.end_date) for r in rows]


def normalize_games(raw: DataFrame, rules: Sequence[tuple[str, dt.date, dt.date]] = DEFAULT_CALENDAR) -> DataFrame:
    """Raw game-log rows to the ``games`` table (one row per distinct raw row).

    ``landed_at`` is ignored when comparing rows, so a game that lands twice
    counts once. ``game_date`` is the game time cut to whole seconds and
    written as UTC text; ``game_type`` comes from the calendar rules applied
    to its UTC date; ``win`` is 1 only for ``W``; NULL matchups count as home.
    """
    rows = distinct_rows(raw, ignore=("landed_at",))
    ts = C.utc_from_epoch_ms(F.col("GAME_DATE"))
    return rows.select(
        C.as_int(F.col("TEAM_ID")).alias("team_id"),
        F.col("TEAM_NAME").alias("team_name"),
        F.col("TEAM_ABBREVIATION").alias("team_abbreviation"),
        C.lenient_int(F.col("GAME_ID")).alias("game_id"),
        C.iso_utc_text(ts).alias("game_date"),
        F.col("MATCHUP").alias("matchup"),
        C.lenient_int(F.col("PTS")).alias("team_pts"),
        C.win_flag(F.col("WL")).alias("win"),
        C.season_phase(F.to_date(ts), rules).alias("game_type"),
        C.is_home(F.col("MATCHUP")).alias("home_game"),
        C.day_from_key(F.col("day")).alias("day"),
    )


def landed_box_scores(raw: DataFrame) -> DataFrame:
    """Stored raw box scores without the rows that repeat another in every column."""
    return settle_repeats(raw, BOX_SCORE_KEYS, DataFrame.distinct)


def normalize_box_scores(raw: DataFrame, keep_landed_at: bool = False, stored: bool = False) -> DataFrame:
    """Raw box scores to the ``boxscores`` table.

    Raw rows identical in every column but ``landed_at`` count once; rows that
    differ anywhere else (a corrected PTS) all stay. With ``keep_landed_at``
    the latest landing time of each row is kept as a bookkeeping column, which
    the serving upsert uses to let the latest correction win.

    Rows travel with their typed columns and a fingerprint of the raw ones, which tells the versions of one player's game
    apart, and a query that needs few of the typed columns moves only those. They are dealt out by player before they are
    compared. So they travel once for this and for a later join to the players, and no map task holds all rows of its
    file in memory only to find that hardly any repeats. With ``stored``,
    for a raw table that is cheap to read again, only rows of players with several rows for a game travel at all.
    """

    def compared(rows: DataFrame) -> DataFrame:
        keys = ("player_id", "game_id", "min", "_row")
        same = [F.max(c).alias(c) for c in rows.columns if c not in keys]
        return rows.repartition("player_id").groupBy(*keys).agg(*same).select(*rows.columns)

    typed = raw.select(
        C.lenient_int(F.col("GAME_ID")).alias("game_id"),
        C.as_int(F.col("TEAM_ID")).alias("team_id"),
        C.as_int(F.col("PLAYER_ID")).alias("player_id"),
        F.col("MIN").alias("min"),
        C.lenient_int(F.col("REB")).alias("reb"),
        C.lenient_int(F.col("AST")).alias("ast"),
        C.lenient_int(F.col("STL")).alias("stl"),
        C.lenient_int(F.col("BLK")).alias("blk"),
        C.lenient_int(F.col("PTS")).alias("pts"),
        C.day_from_key(F.col("day")).alias("day"),
        *([F.col("landed_at")] if keep_landed_at else []),
        C.fingerprint(*[F.col(c) for c in raw.columns if c != "landed_at"]).alias("_row"),
    )
    rows = settle_repeats(typed, ("game_id", "player_id"), compared) if stored else compared(typed)
    return rows.drop("_row")


def latest_profiles(raw: DataFrame) -> DataFrame:
    """The latest-fetched profile row of each player."""
    return latest_per_key(raw, "PERSON_ID", "fetched_at")


# The profile fields that the player table is derived from. Only these are packed into latest-row
# aggregates, so that a scan reads no other profile column.
PROFILE_FIELDS = ("PERSON_ID", "FIRST_NAME", "LAST_NAME", "BIRTHDATE", "COUNTRY", "HEIGHT", "WEIGHT", "SEASON_EXP",
                  "POSITION", "TEAM_ID", "TEAM_CITY", "TEAM_NAME", "fetched_at")


def profile_columns() -> list[Column]:
    """The typed columns of the player table, all but the age, from a raw profile row."""
    return [
        C.as_int(F.col("PERSON_ID")).alias("player_id"),
        C.full_name(F.col("FIRST_NAME"), F.col("LAST_NAME")).alias("player_name"),
        F.col("COUNTRY").alias("country"),
        F.col("HEIGHT").alias("height"),
        C.lenient_int(F.col("WEIGHT")).alias("weight"),
        C.lenient_int(F.col("SEASON_EXP")).alias("season_exp"),
        F.col("POSITION").alias("position"),
        C.as_int(F.col("TEAM_ID")).alias("team_id"),
        C.full_name(F.col("TEAM_CITY"), F.col("TEAM_NAME")).alias("team_name"),
    ]


def normalize_players(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Raw profiles to the ``players`` table, one row per player.

    The latest fetch of a player wins. Names join first and last name (or
    city and nickname) with one space, skipping NULL parts. Age is in whole
    years on ``as_of`` (default: the current date) and NULL when the birth
    date is not in the full ``yyyy-MM-ddTHH:mm:ss`` form.
    """
    latest = latest_profiles(raw.select(*PROFILE_FIELDS))
    return latest.select(*profile_columns(), C.age_years(C.birth_date(F.col("BIRTHDATE")), as_of).alias("age"))
