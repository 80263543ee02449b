"""Team standings from the game log: decided games, wins, losses and win rate.

A game counts once per team however often its row landed. A game whose
result is missing counts in ``games`` but is neither a win nor a loss, so
the win rate is taken over decided games only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.operators.rows import distinct_rows


def team_standings(raw_games: DataFrame, rules, phase: str | None = "Regular Season") -> DataFrame:
    """Per team id, with one of its names: ``games, wins, losses, win_pct`` (optionally one season phase)."""
    rows = distinct_rows(raw_games.select("TEAM_ID", "TEAM_NAME", "GAME_ID", "GAME_DATE", "WL", "landed_at"),
                         ignore=("landed_at",))
    rows = rows.select(
        C.as_int(F.col("TEAM_ID")).alias("team_id"),
        F.trim("TEAM_NAME").alias("team_name"),
        C.lenient_int(F.col("GAME_ID")).alias("game_id"),
        F.col("WL").alias("wl"),
        C.season_phase(F.to_date(C.utc_from_epoch_ms(F.col("GAME_DATE"))), rules).alias("game_type"),
    )
    if phase is not None:
        rows = rows.where(F.col("game_type") == phase)
    per_team = rows.groupBy("team_id").agg(
        F.min("team_name").alias("team_name"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct(F.when(F.col("wl") == "W", F.col("game_id"))).alias("wins"),
        F.count_distinct(F.when(F.col("wl") == "L", F.col("game_id"))).alias("losses"),
    )
    decided = F.col("wins") + F.col("losses")
    return per_team.withColumn("win_pct", F.when(decided > 0, F.col("wins") / decided))
