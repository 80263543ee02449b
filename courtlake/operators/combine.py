"""Combine step: box scores, players and games into the player-per-game table.

The join happens inside one day: a box-score row meets the game rows of the
same ``day``, ``game_id`` and ``team_id``. Only days that have both game rows
and box-score rows are combined; box rows of players without a profile are
dropped, and a box row without a game row keeps all nine game columns NULL
(its ``team_id`` too, since team columns come from the games side).

Join strategy is left to Spark: the players dimension is broadcast when its
size estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and
sort-merge joined beyond it, and AQE re-plans at run time. Only the day sets
are broadcast explicitly; they hold at most one row per calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.schemas import GAME_SIDE_COLUMNS, PLAYER_GAMES_COLUMNS

# Box scores of one day that one task joins and writes; a larger day is dealt out over several tasks.
ROWS_TOGETHER = 1_000_000

_PLAYER_SIDE = ("player_name", "position", "age", "height", "weight", "country", "season_exp")


def game_days(games: DataFrame, game_key: str = "game_id") -> DataFrame:
    """Distinct game days with their number of distinct games, in day order."""
    return games.groupBy("day").agg(F.count_distinct(game_key).alias("games")).orderBy("day")


def _days(df: DataFrame) -> DataFrame:
    return df.select("day").where(F.col("day").isNotNull()).distinct()


def complete_days(box: DataFrame, games: DataFrame) -> DataFrame:
    """Days with at least one game row and one box-score row."""
    return _days(box).join(_days(games), "day", "inner")


def missing_days(games: DataFrame, box: DataFrame) -> DataFrame:
    """Game days that have no box-score rows, the days the combine step skips."""
    return _days(games).join(_days(box), "day", "left_anti")


def incomplete_days(games: DataFrame, box: DataFrame) -> DataFrame:
    """Days that have rows in one input only: ``day, missing`` (``games`` or ``box_scores``)."""
    no_games = _days(box).join(_days(games), "day", "left_anti").withColumn("missing", F.lit("games"))
    return missing_days(games, box).withColumn("missing", F.lit("box_scores")).unionByName(no_games)


def on_complete_days(box: DataFrame, games: DataFrame) -> DataFrame:
    """Box-score rows of the days that also have game rows."""
    # A box row proves that its day has box scores, so only the games' days need a look;
    # they have one row per calendar date, so broadcasting them is bounded.
    return box.join(F.broadcast(_days(games)), "day", "left_semi")


def day_parts(days: DataFrame, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """``day, parts``: over how many tasks the box scores of each day are dealt out; ``days`` has one row per box score."""
    return days.groupBy("day").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_together)).cast("int").alias("parts"))


def player_games(
    box: DataFrame, games: DataFrame, players: DataFrame, keep: tuple[str, ...] = (), parts: DataFrame | None = None
) -> DataFrame:
    """Join the three normalised tables into the 25-column player-per-game table.

    ``keep`` names extra box-score columns (such as ``landed_at``) to carry to
    the output after the standard columns. With ``parts``, from :func:`day_parts`, the rows
    of a day end up in few tasks, so the table can be written by day without another shuffle.
    """
    b = on_complete_days(box, games).alias("b")
    p = players.select("player_id", *_PLAYER_SIDE).alias("p")
    return _with_games(b.join(p, F.col("b.player_id") == F.col("p.player_id"), "inner"), games, keep, parts)


def _with_games(rows: DataFrame, games: DataFrame, keep: tuple[str, ...], parts: DataFrame | None = None) -> DataFrame:
    """Add the game of the same day and team to box-score rows ``b`` that have met their players ``p``."""
    side = {c: "g" for c in GAME_SIDE_COLUMNS}
    side.update({c: "p" for c in _PLAYER_SIDE})
    if parts is not None:
        rows, held = _meet_by_day(rows, games, [*(c for c in PLAYER_GAMES_COLUMNS if side.get(c) != "g"), *keep], side, parts)
        return rows.select(*(held[c] if side.get(c) == "g" else F.col(c) for c in PLAYER_GAMES_COLUMNS), *keep)
    joined = rows.join(
        games.alias("g"),
        (F.col("b.day") == F.col("g.day"))
        & (F.col("b.game_id") == F.col("g.game_id"))
        & (F.col("b.team_id") == F.col("g.team_id")),
        "left",
    )
    cols = [F.col(f"{side.get(c, 'b')}.{c}").alias(c) for c in PLAYER_GAMES_COLUMNS]
    cols += [F.col(f"b.{c}").alias(c) for c in keep]
    return joined.select(*cols)


def _meet_by_day(rows: DataFrame, games: DataFrame, columns: list[str], side: dict[str, str], parts: DataFrame):
    """The left join of box-score rows with their games, dealt out by day; returns it and the columns of the games.

    Spark deals a join out by all of its keys, which would scatter a day over all tasks. So both tables are shuffled as one,
    by day and part of the day, and every box score takes the games that lie beside it.
    """
    game = F.struct(*GAME_SIDE_COLUMNS)
    box = rows.select(*(F.col(f"{side.get(c, 'b')}.{c}").alias(c) for c in columns), F.col("b.team_id").alias("_team"))
    known = games.dropna(subset=["day", "game_id", "team_id"]).select("day", "game_id", F.col("team_id").alias("_team"), game.alias("_game"))
    # One row per calendar date, so the broadcast is bounded.
    both = box.unionByName(known, allowMissingColumns=True).join(F.broadcast(parts), "day", "left")
    dealt = both.withColumn("_part", F.pmod(F.xxhash64("game_id"), F.coalesce("parts", F.lit(1)))).repartition("day", "_part")
    beside = Window.partitionBy("day", "_part", "game_id", "_team")
    met = dealt.withColumn("_games", F.collect_list("_game").over(beside)).where("_game is null")
    return met.select(*columns, F.explode_outer("_games").alias("_met")), {c: F.col(f"_met.{c}").alias(c) for c in GAME_SIDE_COLUMNS}


def player_games_as_played(box: DataFrame, games: DataFrame, versions: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """The player-per-game table with the profile that each player had on the day of the game, and its ``version``.

    ``versions`` comes from :func:`courtlake.operators.history.profile_versions`. A row takes the highest version
    that began on or before its day (UTC), or the first one if none had. All versions of a player travel in one row,
    so the join neither drops nor repeats a box score however often a profile changed. ``parts`` is as for :func:`player_games`.
    """
    fields = [c for c in _PLAYER_SIDE if c != "age"]
    held = F.struct("version", C.utc_date(F.col("valid_from")).alias("since"), "born", *fields)
    players = versions.groupBy("player_id").agg(F.array_sort(F.collect_list(held)).alias("versions"))
    rows = on_complete_days(box, games).join(players, "player_id", "inner")
    begun = F.filter("versions", lambda v: v["since"] <= F.col("day"))
    rows = rows.withColumn("held", F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("versions", F.lit(0))))
    age = C.age_years(F.col("held.born"), F.col("day"))
    b = rows.select(*box.columns, F.struct("held.*", age.alias("age")).alias("p"), F.col("held.version").alias("version"))
    return _with_games(b.alias("b"), games, ("version",), parts)


def unmatched_game_rows(box: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Kept box rows (complete day, known player) that no game row matches.

    One row per ``(day, game_id, team_id, player_id)`` with the number of
    such box rows; ``team_id`` is the box score's.
    """
    b = on_complete_days(box, games).join(players.select("player_id"), "player_id", "left_semi")
    g = games.select("day", "game_id", "team_id").distinct()
    lonely = b.join(g, ["day", "game_id", "team_id"], "left_anti")
    return lonely.groupBy("day", "game_id", "team_id", "player_id").agg(F.count(F.lit(1)).alias("box_rows"))


def dropped_unknown_players(box: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Players on complete days whose box rows are dropped for lack of a profile."""
    b = on_complete_days(box, games).join(players.select("player_id"), "player_id", "left_anti")
    return b.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("box_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
