"""Distinct players and games in any period, from mergeable summaries of each day.

Distinct counts of days can't be added up, since a player takes part on many. A HyperLogLog sketch
of each day's ids can be merged instead, in any order and also with itself. A season is then a few hundred
rows, and no period needs the box scores again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers: a relative error of about 0.7 percent. Counts of up to some thousand ids are practically exact.
SKETCH_SIZE = 14
COUNTED = {"players": "player_id", "games": "game_id"}


def summarise_days(player_games: DataFrame) -> DataFrame:
    """``day`` and one sketch each of the ids of its players and games; repeated rows change nothing."""
    return player_games.groupBy("day").agg(*(F.hll_sketch_agg(F.col(c).cast("bigint"), F.lit(SKETCH_SIZE)).alias(name) for name, c in COUNTED.items()))


def _merged(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))


def in_periods(summaries: DataFrame, lengths: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """``last_day, length, players, games`` for every calendar day of the summaries and the ``lengths`` days up to it.

    Periods of 1, 2, 4, 8 days and so on are each merged from two of half the length. Any other
    period is covered by two of these that overlap, which a merge of sketches allows.
    """
    span = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    days = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 day"))).alias("day"))
    periods = days.join(summaries, "day", "left")

    def extended(by: int) -> DataFrame:
        earlier = periods.select(F.date_add("day", by).alias("day"), *(F.col(name).alias(f"_{name}") for name in COUNTED))
        return periods.join(earlier, "day", "left").select("day", *(_merged(F.col(name), F.col(f"_{name}")).alias(name) for name in COUNTED))

    found, have = None, 1
    for length in sorted(lengths):
        while 2 * have <= length:
            periods, have = extended(have), 2 * have
        whole = extended(length - have) if length > have else periods
        counts = (F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("bigint").alias(name) for name in COUNTED)
        part = whole.select(F.col("day").alias("last_day"), F.lit(length).alias("length"), *counts)
        found = part if found is None else found.unionByName(part)
    return found
