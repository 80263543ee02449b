"""Which teammates win more together than apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def teammate_pairs(player_games: DataFrame) -> DataFrame:
    """``team_id, player_id, mate_id, games, wins, apart_games, apart_wins`` for all who took part in one game together.

    A player took part where ``pts`` is known. Each game's few players are paired within its row, so no join repeats box
    scores. Games apart follow from each one's own count less those together.
    """
    took_part = player_games.where("game_id is not null and team_id is not null and pts is not null")
    games = took_part.groupBy("team_id", "game_id").agg(F.array_sort(F.collect_set("player_id")).alias("players"), F.coalesce(F.max("win"), F.lit(0)).alias("win"))
    won = F.sum((F.col("win") == 1).cast("bigint"))
    placed = games.select("team_id", "win", "players", F.posexplode("players").alias("at", "player_id"))
    own = placed.groupBy("team_id", "player_id").agg(F.count(F.lit(1)).alias("n"), won.alias("w"))
    mates = F.slice("players", F.col("at") + 2, F.size("players"))
    together = placed.select("team_id", "win", "player_id", F.explode(mates).alias("mate_id")).groupBy("team_id", "player_id", "mate_id")
    pairs = together.agg(F.count(F.lit(1)).alias("games"), won.alias("wins"))
    mate = own.select("team_id", F.col("player_id").alias("mate_id"), F.col("n").alias("mate_n"), F.col("w").alias("mate_w"))
    apart = lambda a, b, both: (F.col(a) + F.col(b) - 2 * F.col(both)).cast("bigint")
    return pairs.join(own, ["team_id", "player_id"]).join(mate, ["team_id", "mate_id"]).select(
        "team_id", "player_id", "mate_id", "games", "wins",
        apart("n", "mate_n", "games").alias("apart_games"), apart("w", "mate_w", "wins").alias("apart_wins"),
    )
