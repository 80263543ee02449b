"""One season's inputs and the lazily built tables derived from them.

:class:`Season` reads the raw tables of a folder (``game_log``,
``box_scores``, ``player_profiles``, ``active_roster``, ``season_calendar``,
``filter_states``, one Parquet file each) and builds the normalised tables
and the player-per-game table as one lazy plan, so a query reads only the
columns and rows it needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.functions.columns import day_from_key
from courtlake.operators import combine, normalize
from courtlake.operators.filters import Filters, in_period
from courtlake.sources.tables import read_input

# Ages are taken on the day the profile snapshot was fetched, so that a
# rerun gives the same ages; pass ``as_of=None`` for the current date.
SNAPSHOT_AS_OF = dt.date(2025, 6, 7)


class Season:
    """Inputs of one season lake and the tables built from them."""

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | None = SNAPSHOT_AS_OF):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def rules(self):
        return normalize.calendar_rules(self.raw("season_calendar"))

    def games(self) -> DataFrame:
        return normalize.normalize_games(self.raw("game_log"), self.rules)

    def box_scores(self, keep_landed_at: bool = False) -> DataFrame:
        return normalize.normalize_box_scores(self.raw("box_scores"), keep_landed_at=keep_landed_at)

    def players(self) -> DataFrame:
        return normalize.normalize_players(self.raw("player_profiles"), self.as_of)

    def day_parts(self) -> DataFrame:
        return combine.day_parts(self.raw("box_scores").select(day_from_key(F.col("day")).alias("day")))

    def player_games(self, keep_landed_at: bool = False, by_day: bool = False) -> DataFrame:
        """The player-per-game table; with ``by_day``, the rows of a day lie in few tasks, ready to be written by day."""
        keep = ("landed_at",) if keep_landed_at else ()
        parts = self.day_parts() if by_day else None
        return combine.player_games(self.box_scores(keep_landed_at), self.games(), self.players(), keep=keep, parts=parts)

    def filtered(self, filters: Filters | None = None) -> DataFrame:
        """Player-per-game rows under a filter state (default: the saved default).

        Controls that test only player attributes are applied to the players
        first, and the raw box scores are cut to the eligible player ids before
        the exact de-duplication, so its shuffle carries only rows that can
        reach the result. A time range likewise cuts the games first and the box
        scores to their days. The full filter still runs on the joined rows.
        """
        filters = filters or Filters.default()
        players = self.players()
        box_raw = self.raw("box_scores")
        player_pred = filters.player_side()
        if player_pred is not None:
            players = players.where(player_pred)
            eligible = players.select(F.col("player_id").cast("long").alias("PLAYER_ID"))
            box_raw = box_raw.join(eligible, "PLAYER_ID", "left_semi")
        games = self.games()
        if filters.period_start is not None or filters.period_end is not None:
            games = games.where(in_period(filters.period_start, filters.period_end))
            # One row per calendar date, so the broadcast is bounded.
            days = games.select(F.col("day").alias("game_day")).distinct()
            box_raw = box_raw.join(F.broadcast(days), day_from_key(F.col("day")) == F.col("game_day"), "left_semi")
        box = normalize.normalize_box_scores(box_raw)
        return filters.apply(combine.player_games(box, games, players))
