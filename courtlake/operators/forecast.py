"""Points that players can be expected to score in a game, from what is known before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.operators.form import played_games
from courtlake.sources.workspace import checkpointed

# How much an average player weighs in everyone's level, in points expected of them.
# Squared errors hardly change between 1 and 20.
PRIOR_POINTS = 8.0


def _before(keys: tuple[str, ...] = ()) -> Window:
    """All rows of earlier days; those of the same day take no part."""
    return Window.partitionBy(*keys).orderBy("date").rangeBetween(Window.unboundedPreceding, -1)


def _role_means(played: DataFrame) -> DataFrame:
    """``date, as_starter, as_substitute``: mean points over all earlier days; a role not seen yet has the mean of all, or 0."""
    starter, points = F.col("starts"), F.col("pts")
    sums = {"n": F.count(F.lit(1)), "total": F.sum(points), "n_starter": F.count_if(starter), "total_starter": F.sum(F.when(starter, points).otherwise(0))}
    daily = played.groupBy("date").agg(*(value.alias(name) for name, value in sums.items()))
    # One row for each date of a calendar, so a single task holds them easily.
    so_far = daily.select("date", *(F.sum(name).over(_before()).alias(name) for name in sums))
    everyone = F.coalesce(F.try_divide("total", "n"), F.lit(0.0))
    mean = lambda total, n: F.coalesce(F.try_divide(total, n), everyone)
    return so_far.select(
        "date",
        mean(F.col("total_starter"), F.col("n_starter")).alias("as_starter"),
        mean(F.col("total") - F.col("total_starter"), F.col("n") - F.col("n_starter")).alias("as_substitute"),
    )


def expected_points(box_scores: DataFrame, game_log: DataFrame, players: DataFrame, since: dt.date) -> DataFrame:
    """``game_id, player_id, player_name, day, pts, predicted_pts`` for every game played from ``since`` on.

    Starters score about twice as much as substitutes, and most players are now the one and now the other. So a
    player's level is what they scored so far over what average players would have scored in the same roles. The
    forecast is that level times the mean of the role in the coming game. Players with few games are drawn
    towards the average, and those without any count as average.

    Only earlier days enter a forecast, whichever order the games of one day are in. Takes the raw box scores and game log.
    """
    # Read twice below: for the means of all players and for each player.
    played = checkpointed(played_games(box_scores, game_log, with_role=True).withColumn("date", F.unix_date("day")))
    rows = played.join(F.broadcast(_role_means(played)), "date")
    history = _before(("player_id",))
    so_far = lambda value: F.coalesce(F.sum(value).over(history), F.lit(0))
    starts: Column = F.col("starts").cast("int")
    rows = rows.withColumns({"scored": so_far(F.col("pts")), "started": so_far(starts), "came_on": so_far(1 - starts)})
    average = F.col("started") * F.col("as_starter") + F.col("came_on") * F.col("as_substitute")
    level = (F.col("scored") + PRIOR_POINTS) / (average + PRIOR_POINTS)
    forecast = level * F.when(F.col("starts"), F.col("as_starter")).otherwise(F.col("as_substitute"))
    return rows.where(F.col("day") >= F.lit(since)).join(players.select("player_id", "player_name"), "player_id").select(
        "game_id", "player_id", "player_name", "day", "pts", forecast.alias("predicted_pts")
    )
