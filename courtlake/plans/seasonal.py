"""Jobs that follow players and teams through a season and across player snapshots.

Each function takes a Spark session and the folder with the season's input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courtlake.operators import combine, forecast, form, history, participation, ratings, teammates
from courtlake.operators.filters import Filters
from courtlake.plans.season import Season
from courtlake.schemas import PLAYER_GAMES_COLUMNS
from courtlake.sources import lake as L
from courtlake.sources.workspace import new_lake

# The snapshots of player profiles, in the order in which they replaced each other.
SNAPSHOTS = ("player_profiles", "later_profiles")
# The time range of the date histogram, UTC, both ends included.
SEASON_RANGE = (dt.date(2024, 10, 1), dt.date(2025, 6, 30))
# Points are forecast for the games from this day on.
FORECAST_SINCE = dt.date(2025, 3, 1)


def _versions(season: Season) -> DataFrame:
    return history.profile_versions(*map(season.raw, SNAPSHOTS))


def player_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every player's profile, with the time it was valid."""
    return _versions(Season(spark, folder)).drop("born")


def player_games_as_played(spark: SparkSession, folder: str) -> DataFrame:
    """The player-per-game table with the profile held on the day of the game, written by day and read back."""
    season = Season(spark, folder)
    path = f"{new_lake(spark, 'as-played')}/usage/player_games_as_played"
    rows = combine.player_games_as_played(season.box_scores(), season.games(), _versions(season), season.day_parts())
    L.write_table(rows, path, together=True)
    return L.read_table(spark, path).select(*PLAYER_GAMES_COLUMNS, "version")


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Average winning margin of every team, and the same adjusted for the opponents it met."""
    return ratings.team_ratings(Season(spark, folder).raw("game_log"))


def scoring_form(spark: SparkSession, folder: str) -> DataFrame:
    """Points per player and game, with the mean of the player's last five games."""
    season = Season(spark, folder)
    return form.scoring_form(season.raw("box_scores"), season.raw("game_log"), season.players())


def project_player_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points per player and game from March on, beside those expected before the game."""
    season = Season(spark, folder)
    return forecast.expected_points(season.raw("box_scores"), season.raw("game_log"), season.players(), FORECAST_SINCE)


def scoring_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points per day, week and month of the season under the saved default filters."""
    start, end = SEASON_RANGE
    filters = Filters.default().with_(period_start=f"{start} 00:00:00", period_end=f"{end} 23:59:59.999")
    return form.means_over_time(Season(spark, folder).filtered(filters), "pts", start, end)


def season_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins and average statistics of every player in every season phase."""
    return form.stat_lines(Season(spark, folder).player_games())


def participation_in_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Different players and games in the 7, 30 and 90 days up to every day, from stored summaries of each day."""
    path = f"{new_lake(spark, 'participation')}/summaries/participation"
    participation.summarise_days(Season(spark, folder).player_games().where("pts is not null")).write.parquet(path)
    return participation.in_periods(spark.read.parquet(path))


def teammate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Games and wins of every two teammates, together and apart."""
    return teammates.teammate_pairs(Season(spark, folder).player_games())
