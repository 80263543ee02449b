"""Data-quality jobs over a season folder: day coverage, unmatched and dropped
rows, conflicting versions, id collisions, namesakes, unparsable profile
texts, landing batches and raw schema checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.operators import combine, diagnostics
from courtlake.plans.season import Season
from courtlake.schemas import RAW_KEY_FIELDS
from courtlake.sources.tables import table_path


class RawSchemaError(RuntimeError):
    """A raw key field reads as NULL in every row under the declared schema."""


def game_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct game days of the season log in order, with their number of games."""
    log = Season(spark, folder).raw("game_log")
    days = log.select(C.day_from_key(F.col("day")).alias("day"), F.col("GAME_ID").alias("game_id"))
    return combine.game_days(days, "game_id")


def _day_sets(spark: SparkSession, folder: str):
    season = Season(spark, folder)
    games = season.raw("game_log").select(C.day_from_key(F.col("day")).alias("day"), "GAME_ID")
    box = season.raw("box_scores").select(C.day_from_key(F.col("day")).alias("day"))
    return games, box


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with both game-log and box-score rows, the only days that are combined."""
    games, box = _day_sets(spark, folder)
    return combine.complete_days(box, games)


def missing_box_score_days(spark: SparkSession, folder: str) -> DataFrame:
    """Game days skipped by the combine step because no box scores landed."""
    games, box = _day_sets(spark, folder)
    missing = combine.missing_days(games, box)
    counts = games.groupBy("day").agg(F.count_distinct("GAME_ID").alias("games"))
    return counts.join(missing, "day", "left_semi")


def unmatched_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept player-game rows whose game columns stay empty for lack of a game row."""
    season = Season(spark, folder)
    return combine.unmatched_game_rows(season.box_scores(), season.games(), season.players())


def dropped_unknown_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose box-score rows are dropped because they have no profile."""
    season = Season(spark, folder)
    return combine.dropped_unknown_players(season.box_scores(), season.games(), season.players())


def conflicting_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Player-game keys with several differing box-score versions."""
    return diagnostics.conflicting_versions(Season(spark, folder).box_scores())


def document_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids that several player-game rows would publish to."""
    return diagnostics.document_id_collisions(Season(spark, folder).player_games())


def namesake_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player names shared by several player ids."""
    return diagnostics.namesakes(Season(spark, folder).players())


def profile_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Players whose birth date or weight text is present but cannot be read."""
    return diagnostics.profile_parse_failures(Season(spark, folder).raw("player_profiles"))


def touched_days_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing date, the game days that received raw rows."""
    season = Season(spark, folder)
    return diagnostics.touched_days(season.raw("game_log"), season.raw("box_scores"))


def validate_raw_schemas(spark: SparkSession, folder: str, fail: bool = True) -> DataFrame:
    """Report NULL counts of raw key fields under the declared schemas.

    The report has one row per checked column. When a key column is NULL in
    every row of a non-empty table, the report is logged and the run fails
    with :class:`RawSchemaError` (unless ``fail`` is false).
    """
    season = Season(spark, folder)
    tables = {}
    for name, keys in RAW_KEY_FIELDS.items():
        # Parquet fields match the schema in any case; a key field spelt differently counts as absent.
        present = set(spark.read.parquet(table_path(folder, name)).columns)
        tables[name] = season.raw(name).withColumns({key: F.lit(None) for key in keys if key not in present})
    report = diagnostics.null_key_report(tables, RAW_KEY_FIELDS)
    # The report has one row per checked column, a fixed handful.
    rows = report.collect()
    result = spark.createDataFrame(rows, report.schema)
    failed = [f"{r.table_name}.{r.column_name}" for r in rows if r.failed]
    if failed and fail:
        result.show(truncate=False)
        raise RawSchemaError("raw key fields unreadable under the declared schema: " + ", ".join(failed))
    return result


def unreconciled_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Team games to fetch again: their box scores are missing or don't add up to the final score."""
    season = Season(spark, folder)
    return diagnostics.unreconciled_box_scores(season.raw("game_log"), season.raw("box_scores"))
