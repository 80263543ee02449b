"""Dashboard control jobs: option lists, search and slider bounds.

Every list sees the player-per-game rows that pass the saved selections of
the controls before it in the chain (and the time field); under the saved
default state only the age slider selects anything, so the lists after it
are narrowed to ages 20 to 40.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators.aggregates import bounds, cascade, exists_counts, facet
from courtlake.operators.filters import CONTROL_INDEX, CONTROLS, Filters
from courtlake.plans.season import Season

# The text typed into the team control's search box for the search job.
TEAM_SEARCH_TEXT = "st"

# The option-list controls, in chain order (the two sliders have bounds instead).
OPTION_CONTROLS = ("team_name", "game_type", "home_game", "player_name", "height", "country")


def _options(spark: SparkSession, folder: str, column: str, prefix: str | None = None) -> DataFrame:
    filters = Filters.default()
    rows = Season(spark, folder).player_games().where(filters.before(column))
    return facet(rows, column, prefix=prefix)


def team_name_options(spark: SparkSession, folder: str) -> DataFrame:
    return _options(spark, folder, "team_name")


def team_name_search(spark: SparkSession, folder: str, text: str = TEAM_SEARCH_TEXT) -> DataFrame:
    return _options(spark, folder, "team_name", prefix=text)


def game_type_options(spark: SparkSession, folder: str) -> DataFrame:
    return _options(spark, folder, "game_type")


def home_game_options(spark: SparkSession, folder: str) -> DataFrame:
    return _options(spark, folder, "home_game")


def player_name_options(spark: SparkSession, folder: str) -> DataFrame:
    return _options(spark, folder, "player_name")


def height_options(spark: SparkSession, folder: str) -> DataFrame:
    return _options(spark, folder, "height")


def country_options(spark: SparkSession, folder: str) -> DataFrame:
    return _options(spark, folder, "country")


def age_bounds(spark: SparkSession, folder: str) -> DataFrame:
    rows = Season(spark, folder).player_games().where(Filters.default().before("age"))
    return bounds(rows, "age", "min_age", "max_age")


def experience_bounds(spark: SparkSession, folder: str) -> DataFrame:
    rows = Season(spark, folder).player_games().where(Filters.default().before("season_exp"))
    return bounds(rows, "season_exp", "min_exp", "max_exp")


def cascade_options(spark: SparkSession, folder: str, filters: Filters | None = None) -> DataFrame:
    """All six option lists of the chain in one scan: ``control, value, rows``."""
    filters = filters or Filters.default()
    lists = [
        (CONTROL_INDEX[name], F.col(name).cast("string"), filters.before(name)) for name in OPTION_CONTROLS
    ]
    return cascade(Season(spark, folder).player_games(), lists)


def control_exists_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each option control keeps with its "exists" switch on, and how many in exclude mode."""
    lists = [(number, name) for number, (name, kind) in enumerate(CONTROLS) if kind == "options"]
    return exists_counts(Season(spark, folder).filtered(), lists)
