"""Team ratings: average winning margins adjusted for the strength of the opponents.

A team's rating is its average margin plus the mean rating of its opponents. Over all
teams these are linear equations on the graph of games, solved by conjugate gradients.
Every step is one join of the graph's edges with one column of values, so neither the
graph nor a group of linked teams is ever gathered in one place; only four sums per step
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

# The squared error, relative to the start, at which the solution counts as exact. Rounding allows no less.
PRECISION = 1e-26
MAX_STEPS = 500


def decided_games(game_log: DataFrame) -> DataFrame:
    """``team_id, opponent_id, margin``: two rows for every game with one score for each of exactly two teams.

    Rows that land again change nothing; a game with differing scores for a team, or without one, is left out.
    """
    teams = game_log.where(F.col("GAME_ID").isNotNull() & F.col("TEAM_ID").isNotNull()).groupBy("GAME_ID", "TEAM_ID")
    scored = teams.agg(F.min("PTS").alias("pts"), F.max("PTS").alias("most"))
    side = F.struct(F.col("TEAM_ID").alias("team"), "pts")
    games = scored.groupBy("GAME_ID").agg(
        F.count(F.lit(1)).alias("teams"),
        F.bool_and(F.coalesce(F.col("pts") == F.col("most"), F.lit(False))).alias("clear"),
        F.min(side).alias("a"),
        F.max(side).alias("b"),
    )
    games = games.where((F.col("teams") == 2) & F.col("clear"))
    sides = [
        F.struct(F.col(f"{own}.team").alias("team_id"), F.col(f"{other}.team").alias("opponent_id"), (F.col(f"{own}.pts") - F.col(f"{other}.pts")).alias("margin"))
        for own, other in (("a", "b"), ("b", "a"))
    ]
    return games.select(F.explode(F.array(*sides)).alias("side")).select("side.*")


def team_ratings(game_log: DataFrame) -> DataFrame:
    """``team_id, games, avg_margin, rating`` for every team with a decided game.

    Within each group of teams that games link, the ratings, each times the team's games, sum to 0.
    """
    edges = decided_games(game_log).groupBy("team_id", "opponent_id").agg(F.count(F.lit(1)).alias("met"), F.sum("margin").alias("margin"))
    edges = checkpointed(edges)
    teams = edges.groupBy("team_id").agg(F.sum("met").alias("games"), F.sum("margin").alias("total"))
    # In each step: the solution so far, what it leaves unexplained, and the direction to move in. All begin
    # with sums of 0 over each group, and keep them.
    state = teams.select("team_id", "games", "total", F.lit(0.0).alias("rating"), F.col("total").alias("rest"), (F.col("total") / F.col("games")).alias("way"))
    first = None
    for _ in range(MAX_STEPS):
        met = edges.join(state.select(F.col("team_id").alias("opponent_id"), "way"), "opponent_id")
        pulled = met.groupBy("team_id").agg(F.sum(F.col("met") * F.col("way")).alias("pulled"))
        state = state.join(pulled, "team_id").withColumn("change", F.col("games") * F.col("way") - F.col("pulled")).drop("pulled")
        state = checkpointed(state)
        over = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("games")), F.lit(0.0))
        rest, bent, cross, change = state.agg(
            over("rest", "rest"), F.coalesce(F.sum(F.col("way") * F.col("change")), F.lit(0.0)), over("rest", "change"), over("change", "change")
        ).first()
        first = rest if first is None else first
        if rest <= PRECISION * first or bent <= 0:
            break
        length = rest / bent
        left = max(0.0, rest - 2 * length * cross + length * length * change)
        smaller = F.col("rest") - length * F.col("change")
        state = state.select(
            "team_id", "games", "total", (F.col("rating") + length * F.col("way")).alias("rating"), smaller.alias("rest"),
            (smaller / F.col("games") + left / rest * F.col("way")).alias("way"),
        )
    else:
        raise RuntimeError(f"ratings did not settle in {MAX_STEPS} steps")
    return state.select("team_id", F.col("games").cast("bigint").alias("games"), (F.col("total") / F.col("games")).alias("avg_margin"), "rating")
