"""The season refresh: raw inputs to the serving table, every lake layer written.

Layout under the lake root::

    raw/game_log/day=YYYYMMDD/        JSON lines as received
    raw/box_scores/day=YYYYMMDD/      JSON lines, repeated rows dropped
    raw/player_profiles/              JSON lines, latest fetch per player
    formatted/games/day=yyyy-MM-dd/   Parquet
    formatted/box_scores/day=.../     Parquet (+ landed_at bookkeeping)
    formatted/players/                Parquet snapshot
    usage/player_games/day=.../       Parquet (+ landed_at bookkeeping)
    serving/usage_documents/day=.../  Parquet keyed by doc_id
    reports/incomplete_days/          days skipped for lack of games or box scores

Each layer is one plan over all (or the selected) days, and each
day-partitioned write replaces only the days it computes. A rerun on the
same input rewrites the same content, so the refresh is idempotent; the
player snapshot and ``as_of`` affect every day, so a new snapshot combines all
days again (:func:`replace_players`) but publishes only what it changed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.functions.columns import day_key
from courtlake.operators import combine, diagnostics, normalize
from courtlake.plans.season import SNAPSHOT_AS_OF, Season
from courtlake.schemas import RAW_BOX_SCORES, RAW_GAME_LOG, RAW_PLAYER_PROFILES, SERVING_COLUMNS
from courtlake.sources import lake as L
from courtlake.sources import raw as R
from courtlake.sources import serving as S
from courtlake.sources.fs import LakeFS

log = logging.getLogger(__name__)

SERVING_TABLE = "usage_documents"


@dataclass(frozen=True)
class LakePaths:
    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def formatted(self, name: str) -> str:
        return f"{self.root}/formatted/{name}"

    @property
    def player_games(self) -> str:
        return f"{self.root}/usage/player_games"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    @property
    def serving_root(self) -> str:
        return f"{self.root}/serving"

    @property
    def serving(self) -> str:
        return f"{self.serving_root}/{SERVING_TABLE}"


def _day_keys(days: Iterable[dt.date] | None) -> list[Column] | None:
    return None if days is None else [day_key(F.lit(day)) for day in sorted(days)]


def land(season: Season, paths: LakePaths, days: Iterable[dt.date] | None = None) -> None:
    """Land the raw inputs; with ``days``, only those day folders are replaced."""
    keys = _day_keys(days)

    def pick(df: DataFrame) -> DataFrame:
        return df if keys is None else df.where(F.col("day").isin(keys))

    R.write_raw(pick(season.raw("game_log")), paths.raw("game_log"))
    R.write_raw(normalize.landed_box_scores(pick(season.raw("box_scores"))), paths.raw("box_scores"))
    R.write_raw(normalize.latest_profiles(season.raw("player_profiles")), paths.raw("player_profiles"), by=None)


def format_layers(
    spark: SparkSession, paths: LakePaths, rules, as_of: dt.date | None, days: Iterable[dt.date] | None = None
) -> None:
    """Normalise the landed raw layer into the formatted Parquet tables."""
    keys = _day_keys(days)

    def raw(name, schema):
        df = R.read_raw(spark, paths.raw(name), schema)
        return df if keys is None else df.where(F.col("day").isin(keys))

    L.write_table(normalize.normalize_games(raw("game_log", RAW_GAME_LOG), rules), paths.formatted("games"))
    L.write_table(
        normalize.normalize_box_scores(raw("box_scores", RAW_BOX_SCORES), keep_landed_at=True, stored=True),
        paths.formatted("box_scores"),
    )
    players = normalize.normalize_players(R.read_raw(spark, paths.raw("player_profiles"), RAW_PLAYER_PROFILES), as_of)
    L.write_table(players, paths.formatted("players"), by=None)


def combine_layer(spark: SparkSession, paths: LakePaths, days: Iterable[dt.date] | None = None) -> list[dt.date]:
    """Build the player-per-game table from the formatted layer.

    Returns the days skipped because their games or box scores are missing.
    Their report always covers the whole season, also when ``days`` selects a few.
    Selected days that are no longer complete are moved aside, so the table
    never keeps a day that the current inputs would not produce.
    """
    games = L.read_table(spark, paths.formatted("games"))
    box = L.read_table(spark, paths.formatted("box_scores"))
    players = L.read_table(spark, paths.formatted("players"), by=None)
    report = combine.incomplete_days(games, box)
    if days is not None:
        wanted = sorted(days)
        games = games.where(F.col("day").isin(wanted))
        box = box.where(F.col("day").isin(wanted))
    usage = combine.player_games(box, games, players, keep=("landed_at",), parts=combine.day_parts(box))
    L.write_table(usage, paths.player_games, together=True)
    if days is not None:
        complete = {r.day for r in combine.complete_days(box, games).collect()}
        stale = [d.isoformat() for d in wanted if d not in complete]
        if stale and LakeFS(spark).exists(paths.player_games):
            L.retire_partitions(spark, paths.player_games, stale)
    report.write.mode("overwrite").parquet(paths.report("incomplete_days"))
    missing = sorted((r.day, r.missing) for r in spark.read.parquet(paths.report("incomplete_days")).collect())
    if missing:
        log.warning("days not combined: %s", ", ".join(f"{day} (no {table})" for day, table in missing))
    return [day for day, _ in missing]


def compact_layers(spark: SparkSession, paths: LakePaths) -> None:
    """One file per day in every day-partitioned layer, one file for the snapshot."""
    for path in (paths.formatted("games"), paths.formatted("box_scores"), paths.player_games):
        L.compact_partitions(spark, path)
    L.compact_snapshot(spark, paths.formatted("players"))


def publish(spark: SparkSession, paths: LakePaths, days: Iterable[dt.date] | None = None) -> list:
    """Upsert the player-per-game rows (all, or of ``days``) into the serving table."""
    usage = L.read_table(spark, paths.player_games)
    if days is not None:
        usage = usage.where(F.col("day").isin(sorted(days)))
    return S.upsert(spark, paths.serving, S.with_document_id(usage), stored=True)


def publish_changes(spark: SparkSession, paths: LakePaths, index: str) -> DataFrame:
    """Publish only documents that are new or differ from the stored ones; returns ``doc_id, change, changed_columns``.

    Their new versions are also written as bulk-load files for the search index, so that neither the index nor the
    serving table takes in documents that stayed the same.
    """
    fs = LakeFS(spark)
    latest = S.latest_of_stored(S.with_document_id(L.read_table(spark, paths.player_games)))
    found = diagnostics.changed_documents(latest, L.read_table(spark, paths.serving), SERVING_COLUMNS)
    path = fs.fresh_dir(paths.report("changed_documents"), "run")
    found.write.parquet(path)
    changes = spark.read.parquet(path)
    documents = changes.drop("change", "changed_columns")
    S.write_bulk(documents, fs.fresh_dir(f"{paths.root}/bulk", index), index)
    S.upsert(spark, paths.serving, documents)
    return changes.select("doc_id", "change", "changed_columns")


def replace_players(spark: SparkSession, lake: str, profiles: DataFrame, as_of: dt.date | None, index: str) -> DataFrame:
    """Bring a refreshed lake up to date with a new player snapshot; returns the documents that changed.

    The snapshot replaces the one before it as a whole, and every day is combined again. Documents of players
    that it lacks stay as they are, since publishing never deletes.
    """
    paths = LakePaths(lake.rstrip("/"))
    R.write_raw(normalize.latest_profiles(profiles), paths.raw("player_profiles"), by=None)
    landed = R.read_raw(spark, paths.raw("player_profiles"), RAW_PLAYER_PROFILES)
    L.write_table(normalize.normalize_players(landed, as_of), paths.formatted("players"), by=None)
    combine_layer(spark, paths)
    compact_layers(spark, paths)
    return publish_changes(spark, paths, index)


def read_serving_table(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return L.read_table(spark, paths.serving).select(*SERVING_COLUMNS)


def refresh(
    spark: SparkSession,
    inputs: str,
    lake: str,
    as_of: dt.date | None = SNAPSHOT_AS_OF,
    days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Run the refresh from the input tables in ``inputs`` into the lake at ``lake``.

    With ``days`` only those game days are recomputed in every
    day-partitioned layer. Returns the serving table.
    """
    season = Season(spark, inputs, as_of)
    paths = LakePaths(lake.rstrip("/"))
    days = None if days is None else sorted(set(days))
    land(season, paths, days)
    format_layers(spark, paths, season.rules, as_of, days)
    combine_layer(spark, paths, days)
    compact_layers(spark, paths)
    publish(spark, paths, days)
    return read_serving_table(spark, paths)

