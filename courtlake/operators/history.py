"""Versions of player profiles across snapshots.

A snapshot replaces the one before it as a whole, so what a player's profile
said earlier would be lost. The history keeps every version with the time it
was valid, which lets past games be read with the profile held then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.operators.normalize import PROFILE_FIELDS, profile_columns
from courtlake.operators.rows import latest_per_key

VERSIONED = ("player_name", "country", "height", "weight", "season_exp", "position", "team_id", "team_name")


def profile_versions(*snapshots: DataFrame) -> DataFrame:
    """One row per player and version of the profile, from raw profile snapshots in their order.

    A player's fetches follow each other by snapshot, then by ``fetched_at``; fetches of one
    snapshot at the same time count once. A fetch opens a new version if any of the ``VERSIONED``
    values differs from the fetch before it (NULL equals NULL), also where it returns to earlier
    values. A version is valid until the next one begins. The last is open-ended if the player is in
    the last snapshot; otherwise it ends when that snapshot's first row was fetched. ``born`` is the birth date as
    stated by the fetch that opened the version.
    """
    rows = None
    for number, snapshot in enumerate(snapshots):
        fetched = snapshot.select(*PROFILE_FIELDS, F.lit(number).alias("snapshot"))
        rows = fetched if rows is None else rows.unionByName(fetched)
    rows = latest_per_key(rows, ("PERSON_ID", "snapshot", "fetched_at"), ())
    rows = rows.select(*profile_columns(), C.birth_date(F.col("BIRTHDATE")).alias("born"), "snapshot", F.col("fetched_at").alias("valid_from"))

    in_order = Window.partitionBy("player_id").orderBy("snapshot", "valid_from")
    values = F.struct(*VERSIONED)
    earlier = F.lag(values).over(in_order)
    last = F.max("snapshot").over(Window.partitionBy("player_id"))
    opened = rows.select("*", (earlier.isNull() | ~values.eqNullSafe(earlier)).alias("opens"), last.alias("last_seen")).where("opens")

    # A single row: when the last snapshot was taken.
    taken = snapshots[-1].agg(F.min("fetched_at").alias("taken"))
    found_gone = F.when(F.col("last_seen") < len(snapshots) - 1, F.col("taken"))
    following = F.row_number().over(in_order), F.lead("valid_from").over(in_order), F.lead("snapshot").over(in_order)
    numbered = opened.select("*", following[0].alias("version"), following[1].alias("next_from"), following[2].alias("next_snapshot"))
    return numbered.crossJoin(F.broadcast(taken)).select(
        "player_id", "version", *VERSIONED, "valid_from",
        F.when(F.col("next_snapshot").isNull(), found_gone).otherwise(F.col("next_from")).alias("valid_to"), "born",
    )
