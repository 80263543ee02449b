"""The nine dashboard panels over the player-per-game table.

Every panel takes rows that already passed the shared filter context
(:class:`courtlake.operators.filters.Filters`) and applies its own panel
filter. Leaderboards group by ``player_name`` as stored, so namesakes merge;
wins are distinct games, since summing ``win`` would count each player.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.columns import iso_utc_instant
from courtlake.operators.aggregates import (
    distinct_count,
    metric_by,
    month_grid_average,
    share,
    top_k,
    top_with_other,
)
from courtlake.operators.filters import any_of, equals, exists

WIN_GOAL = 45
WIN_PHASES = ("Regular Season", "Playoffs")
LEADERBOARD_SIZE = 5


def _average_leaders(df: DataFrame, metric: str, name: str, key: str = "player_name", k: int = LEADERBOARD_SIZE) -> DataFrame:
    # The three average panels all test ``pts``, even for assists and rebounds.
    rows = df.where(exists("pts"))
    return top_k(metric_by(rows, key, F.avg(metric), name), key, name, k)


def points_leaders(df: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top players by mean points per game: ``player_name, avg_pts``."""
    return _average_leaders(df, "pts", "avg_pts", k=k)


def assists_leaders(df: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top players by mean assists, over rows that have points: ``player_name, avg_ast``."""
    return _average_leaders(df, "ast", "avg_ast", k=k)


def rebounds_leaders(df: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top players by mean rebounds, over rows that have points: ``player_name, avg_reb``."""
    return _average_leaders(df, "reb", "avg_reb", k=k)


def most_experienced(df: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top players by greatest seasons of experience: ``player_name, season_exp``."""
    return top_k(metric_by(df, "player_name", F.max("season_exp"), "season_exp"), "player_name", "season_exp", k)


def players_by_country(df: DataFrame, approx: bool = False, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Distinct players per country, top five plus Other: ``country, is_other, players``."""
    return top_with_other(df.where(exists("player_id")), "country", "player_id", k=k, approx=approx, name="players")


def home_away_wins(df: DataFrame, approx: bool = False) -> DataFrame:
    """Games won at home and away with each side's share: ``home_game, wins, pct``."""
    wins = metric_by(df.where(equals("win", 1)), "home_game", distinct_count("game_id", approx), "wins")
    return share(top_k(wins, "home_game", "wins", 2), "wins", "pct")


def team_wins(df: DataFrame, approx: bool = False, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top team names by regular-season and playoff wins: ``team_name, wins``."""
    rows = df.where(equals("win", 1) & any_of("game_type", WIN_PHASES))
    return top_k(metric_by(rows, "team_name", distinct_count("game_id", approx), "wins"), "team_name", "wins", k)


def points_by_month(df: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Monthly mean points of the top scorers: ``player_name, month, avg_pts``.

    Players are ranked on all their rows (not on monthly means); every month
    between the first and last month of the chosen players is listed.
    """
    rows = df.where(exists("pts"))
    leaders = points_leaders(rows, k).select("player_name")
    # ``leaders`` holds at most k names, so broadcasting it is bounded.
    chosen = rows.join(F.broadcast(leaders), "player_name", "left_semi")
    month_of = F.to_date(iso_utc_instant(F.col("game_date")))
    return month_grid_average(chosen.where(F.col("game_date").isNotNull()), "player_name", month_of, "pts", "avg_pts")


def win_goal(df: DataFrame, goal: int = WIN_GOAL, approx: bool = False) -> DataFrame:
    """Regular-season games won against a goal, always one row: ``wins, goal, progress``."""
    rows = df.where(equals("win", 1) & equals("game_type", "Regular Season"))
    counted = rows.agg(distinct_count("game_id", approx).alias("wins"))
    return counted.select(
        F.col("wins").cast("bigint").alias("wins"),
        F.lit(goal).cast("int").alias("goal"),
        (F.col("wins") / F.lit(float(goal))).alias("progress"),
    )


def dashboard_panels(df: DataFrame) -> DataFrame:
    """All nine panels in one long table.

    Columns: ``panel`` (query name), ``label`` (the group as text, NULL for
    the Other row and for the win goal), ``is_other``, ``month`` (monthly
    panel only), ``value`` (the metric as a double) and ``extra`` (share for
    home and away wins, progress for the win goal).
    """
    def shape(panel, frame, label=None, value=None, is_other=None, month=None, extra=None):
        return frame.select(
            F.lit(panel).alias("panel"),
            (F.col(label).cast("string") if label else F.lit(None).cast("string")).alias("label"),
            (F.col(is_other) if is_other else F.lit(False)).alias("is_other"),
            (F.col(month) if month else F.lit(None).cast("date")).alias("month"),
            F.col(value).cast("double").alias("value"),
            (F.col(extra).cast("double") if extra else F.lit(None).cast("double")).alias("extra"),
        )

    parts = [
        shape("points_leaders", points_leaders(df), "player_name", "avg_pts"),
        shape("assists_leaders", assists_leaders(df), "player_name", "avg_ast"),
        shape("rebounds_leaders", rebounds_leaders(df), "player_name", "avg_reb"),
        shape("most_experienced", most_experienced(df), "player_name", "season_exp"),
        shape("players_by_country", players_by_country(df), "country", "players", is_other="is_other"),
        shape("home_away_wins", home_away_wins(df), "home_game", "wins", extra="pct"),
        shape("team_wins", team_wins(df), "team_name", "wins"),
        shape("points_by_month", points_by_month(df), "player_name", "avg_pts", month="month"),
        shape("win_goal", win_goal(df), None, "wins", extra="progress"),
    ]
    return reduce(DataFrame.unionByName, parts)
