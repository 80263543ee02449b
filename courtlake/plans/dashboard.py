"""Dashboard jobs: the nine panels and their variants, read from a season folder.

Each function takes a Spark session and the folder holding the season's
input tables and returns the panel's rows as a lazy DataFrame. The plan runs
from the raw tables through normalisation, the combine join and the filter
context to the panel in one go; Catalyst prunes every column the panel does
not need down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators import panels as P
from courtlake.operators import standings
from courtlake.operators.aggregates import top_k, top_k_per_group
from courtlake.operators.filters import Filters
from courtlake.operators.saved_filters import tag_states
from courtlake.plans.season import Season
from courtlake.sources.workspace import checkpointed

# The time range of the one-month leaderboard: January 2025, UTC, inclusive.
JANUARY_2025 = ("2025-01-01 00:00:00", "2025-01-31 23:59:59.999")
# The country left out by the excluding variant of the country panel.
EXCLUDED_COUNTRY = "USA"


def filtered_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Player-per-game rows under the saved default filters, repeats kept."""
    return Season(spark, folder).filtered()


def points_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return P.points_leaders(Season(spark, folder).filtered())


def assists_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return P.assists_leaders(Season(spark, folder).filtered())


def rebounds_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return P.rebounds_leaders(Season(spark, folder).filtered())


def most_experienced(spark: SparkSession, folder: str) -> DataFrame:
    return P.most_experienced(Season(spark, folder).filtered())


def players_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return P.players_by_country(Season(spark, folder).filtered())


def home_away_wins(spark: SparkSession, folder: str) -> DataFrame:
    return P.home_away_wins(Season(spark, folder).filtered())


def team_wins(spark: SparkSession, folder: str) -> DataFrame:
    return P.team_wins(Season(spark, folder).filtered())


def points_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return P.points_by_month(Season(spark, folder).filtered())


def win_goal(spark: SparkSession, folder: str) -> DataFrame:
    return P.win_goal(Season(spark, folder).filtered())


def approx_players_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return P.players_by_country(Season(spark, folder).filtered(), approx=True)


def approx_team_wins(spark: SparkSession, folder: str) -> DataFrame:
    return P.team_wins(Season(spark, folder).filtered(), approx=True)


def approx_home_away_wins(spark: SparkSession, folder: str) -> DataFrame:
    return P.home_away_wins(Season(spark, folder).filtered(), approx=True)


def approx_win_goal(spark: SparkSession, folder: str) -> DataFrame:
    return P.win_goal(Season(spark, folder).filtered(), approx=True)


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    """All nine panels over one shared, checkpointed filtered input.

    The filtered rows are written once to the session's checkpoint folder,
    which cuts the lineage back to the raw tables; the nine panels then read
    that copy instead of re-running normalisation and the joins nine times.
    """
    shared = checkpointed(Season(spark, folder).filtered())
    return P.dashboard_panels(shared)


def points_leaders_by_player_id(spark: SparkSession, folder: str) -> DataFrame:
    """Points leaderboard keyed by player id, so namesakes stay apart."""
    rows = Season(spark, folder).filtered().where(F.col("pts").isNotNull())
    per_player = rows.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.avg("pts").alias("avg_pts")
    )
    return top_k(per_player, "player_id", "avg_pts")


def _leaders_per(rows: DataFrame, group: str) -> DataFrame:
    rows = rows.where(F.col(group).isNotNull() & F.col("pts").isNotNull())
    per = rows.groupBy(group, "player_name").agg(F.avg("pts").alias("avg_pts"))
    return top_k_per_group(per, group, "player_name", "avg_pts", P.LEADERBOARD_SIZE)


def points_leaders_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """The points leaderboard for every team-name selection, in one job."""
    return _leaders_per(Season(spark, folder).filtered(), "team_name").where(F.col("player_name").isNotNull())


def points_leaders_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """The points leaderboard for every season-phase selection, in one job."""
    return _leaders_per(Season(spark, folder).filtered(), "game_type").where(F.col("player_name").isNotNull())


def points_leaders_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """The points leaderboard under a one-month dashboard time range."""
    start, end = JANUARY_2025
    filters = Filters.default().with_(period_start=start, period_end=end)
    return P.points_leaders(Season(spark, folder).filtered(filters))


def players_by_country_excluding(spark: SparkSession, folder: str) -> DataFrame:
    """The country panel with the country control excluding one country."""
    filters = Filters.default().with_(country=(EXCLUDED_COUNTRY,), exclude=frozenset({"country"}))
    return P.players_by_country(Season(spark, folder).filtered(filters))


def saved_filter_win_goal(spark: SparkSession, folder: str) -> DataFrame:
    """The win goal for every saved filter state, in one pass over the data."""
    season = Season(spark, folder)
    states = season.raw("filter_states")
    rows = season.player_games().where((F.col("win") == 1) & (F.col("game_type") == "Regular Season"))
    tagged = tag_states(rows, states)
    wins = tagged.groupBy("state_id").agg(F.count_distinct("game_id").alias("wins"))
    # One row per saved state, including states that keep no winning row.
    every = states.select(F.col("state_id").cast("bigint").alias("state_id"))
    counted = every.join(wins, "state_id", "left").select("state_id", F.coalesce("wins", F.lit(0)).alias("wins"))
    return counted.select(
        "state_id",
        F.col("wins").cast("bigint").alias("wins"),
        F.lit(P.WIN_GOAL).cast("int").alias("goal"),
        (F.col("wins") / F.lit(float(P.WIN_GOAL))).alias("progress"),
    )


def saved_filter_points_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The points leaderboard for every saved filter state, in one pass over the data."""
    season = Season(spark, folder)
    rows = season.player_games().where(F.col("pts").isNotNull())
    tagged = tag_states(rows, season.raw("filter_states")).where(F.col("player_name").isNotNull())
    per = tagged.groupBy("state_id", "player_name").agg(F.avg("pts").alias("avg_pts"))
    return top_k_per_group(per, "state_id", "player_name", "avg_pts", P.LEADERBOARD_SIZE)



def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season standings per team: games, wins, losses and win rate."""
    season = Season(spark, folder)
    return standings.team_standings(season.raw("game_log"), season.rules)


def player_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Games per player under the saved default filters: listed, and played (with points).

    The average leaderboards have no minimum number of games; this table is
    what a minimum-games rule would be applied with.
    """
    rows = Season(spark, folder).filtered()
    return rows.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count_distinct("game_id").alias("games"),
        F.count_distinct(F.when(F.col("pts").isNotNull(), F.col("game_id"))).alias("played"),
    )
