"""How players score from game to game, from date to date and from phase to phase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.operators.aggregates import INTERVALS
from courtlake.operators.combine import on_complete_days

FORM_GAMES = 5


def played_games(box_scores: DataFrame, game_log: DataFrame, with_role: bool = False) -> DataFrame:
    """``game_id, player_id, day, pts`` of every game a player took part in; ``with_role`` adds ``starts``, whether they were in the first line-up.

    Takes the raw box scores and game log. Of several box scores of a player in a game the one that landed last
    counts (then the later day, then more points), so a correction replaces the original. Games without points were not played.
    """
    raw_day = C.day_from_key(F.col("day"))
    role = [(F.coalesce("START_POSITION", F.lit("")) != "").alias("starts")] if with_role else []
    box = box_scores.select(C.lenient_int(F.col("GAME_ID")).alias("game_id"), C.as_int(F.col("PLAYER_ID")).alias("player_id"), "landed_at", raw_day.alias("day"), C.lenient_int(F.col("PTS")).alias("pts"), *role)
    box = on_complete_days(box.where(F.col("game_id").isNotNull()), game_log.select(raw_day.alias("day")))
    kept = ["day", "pts"] + ["starts"] * with_role
    # A maximum is found in every map task first, so repeats and corrections are hardly shuffled.
    last = box.groupBy("game_id", "player_id").agg(F.max(F.struct("landed_at", *kept)).alias("last"))
    return last.select("game_id", "player_id", *(f"last.{name}" for name in kept)).where(F.col("pts").isNotNull())


def scoring_form(box_scores: DataFrame, game_log: DataFrame, players: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Points of every game a player took part in (see :func:`played_games`), and their mean over that game and the ones before it."""
    played = played_games(box_scores, game_log)
    before = Window.partitionBy("player_id").orderBy("day", "game_id").rowsBetween(1 - games, Window.currentRow)
    return played.join(players.select("player_id", "player_name"), "player_id").select(
        "game_id", "player_id", "player_name", "day", "pts", F.avg("pts").over(before).alias(f"avg_last_{games}")
    )


def means_over_time(rows: DataFrame, value: str, start: dt.date, end: dt.date, units: tuple[str, ...] = ("day", "week", "month")) -> DataFrame:
    """``unit, bucket, rows, avg_<value>``: a date histogram for several units at once, empty buckets included.

    ``rows`` have a ``game_date`` between ``start`` and ``end``. They are counted and summed by day, in one pass; weeks (from Monday) and months
    are then made of these few sums. A bucket is named by its first day, and those only partly in the range stay.
    """
    day = F.to_date(C.iso_utc_instant(F.col("game_date")))
    daily = rows.where(F.col(value).isNotNull()).groupBy(day.alias("date")).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    first = lambda date, unit: date if unit == "day" else F.trunc(date, unit)
    buckets = F.array(*(F.struct(F.lit(unit).alias("unit"), first(F.col("date"), unit).alias("bucket")) for unit in units))
    summed = daily.select(F.explode(buckets).alias("b"), "n", "total").groupBy("b.unit", "b.bucket").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    listed = F.array(*(F.struct(F.lit(unit).alias("unit"), F.sequence(first(F.lit(start), unit), F.lit(end), F.expr(INTERVALS[unit])).alias("buckets")) for unit in units))
    grid = rows.sparkSession.range(1).select(F.explode(listed).alias("u")).select("u.unit", F.explode("u.buckets").alias("bucket"))
    return grid.join(summed, ["unit", "bucket"], "left").select(
        "unit", "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"), (F.col("total") / F.col("n")).alias(f"avg_{value}")
    )


STATISTICS = ("pts", "ast", "reb", "stl", "blk")


def stat_lines(player_games: DataFrame, group: str = "game_type") -> DataFrame:
    """Games, wins and average statistics per player and season phase; rows without a phase form a group of their own.

    Repeated and corrected rows each count in the means, but not in ``games`` and ``wins``. Rows are summed up by game first,
    which leaves one row for each game to count.
    """
    sums = [part for c in STATISTICS for part in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n"))]
    by_game = player_games.where(F.col("pts").isNotNull()).groupBy("player_id", group, "game_id").agg(
        F.max("player_name").alias("player_name"), F.max("win").alias("win"), *sums
    )
    won = F.when(F.col("win") == 1, F.col("game_id"))
    return by_game.groupBy("player_id", group).agg(
        F.max("player_name").alias("player_name"), F.count("game_id").alias("games"), F.count(won).alias("wins"),
        *(F.try_divide(F.sum(f"{c}_sum").cast("double"), F.sum(f"{c}_n")).alias(f"avg_{c}") for c in STATISTICS),
    )
