"""Raw landing, lake tables, compaction and the serving table: round trips and laws."""

import datetime as dt
import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from courtlake.operators import normalize
from courtlake.plans.season import Season
from courtlake.sources import lake as L
from courtlake.sources.fs import LakeFS

from .helpers import bag


def scratch():
    return tempfile.mkdtemp(prefix="courtlake-test-")


def test_day_compaction_is_one_file_per_day_and_idempotent(spark, small):
    path = f"{scratch()}/formatted/box_scores"
    rows = Season(spark, small).box_scores()
    rows.repartition(4).write.partitionBy("day").parquet(path)
    os.makedirs(f"{path}/day=2024-11-05")
    before = bag(L.read_table(spark, path).collect())
    fs = LakeFS(spark)
    assert L.compact_partitions(spark, path)
    for name, full, is_dir in fs.list(path):
        if is_dir and name.startswith("day=") and name != "day=2024-11-05":
            assert len(fs.data_files(full)) == 1
    assert fs.data_files(f"{path}/day=2024-11-05") == []
    assert bag(L.read_table(spark, path).collect()) == before
    assert L.compact_partitions(spark, path) == []


def test_compaction_shuffles_no_rows(spark):
    path = f"{scratch()}/formatted/days"
    rows = spark.range(60).withColumn("day", F.expr("date_add(date'2025-01-01', int(id % 3))"))
    rows.repartition(4).write.partitionBy("day").parquet(path)
    next_shuffle = spark.sparkContext._jsc.sc().newShuffleId
    before = next_shuffle()
    assert len(L.compact_partitions(spark, path)) == 3
    assert next_shuffle() == before + 1
    assert bag(L.read_table(spark, path).collect()) == bag(rows.collect())


def test_interrupted_day_swap_rolls_forward(spark, small):
    path = f"{scratch()}/formatted/box_scores"
    rows = Season(spark, small).box_scores().where(F.col("day") == dt.date(2024, 12, 17))
    rows.repartition(3).write.partitionBy("day").parquet(path)
    before = bag(L.read_table(spark, path).collect())
    # Simulate a run stopped between its two renames: new file staged, old folder moved aside.
    staging = f"{path}/_staging-x"
    rows.coalesce(1).write.partitionBy("day").parquet(staging)
    os.makedirs(f"{path}/_superseded-x")
    os.rename(f"{path}/day=2024-12-17", f"{path}/_superseded-x/day=2024-12-17")
    assert bag(L.read_table(spark, path).collect()) == before
    assert len(LakeFS(spark).data_files(f"{path}/day=2024-12-17")) == 1
    assert L.compact_partitions(spark, path) == []


def test_interrupted_snapshot_swap_is_finished_by_the_reader(spark):
    folder = scratch()
    path = f"{folder}/players"
    spark.range(2).write.parquet(f"{folder}/_staging-players-a")  # left by a run that stopped while writing
    spark.range(5).coalesce(1).write.parquet(f"{folder}/_staging-players-b")
    spark.range(5).write.parquet(f"{folder}/_superseded-players-b")
    assert L.read_table(spark, path, by=None).count() == 5


def test_snapshot_compaction(spark, small):
    path = f"{scratch()}/formatted/players"
    players = Season(spark, small).players()
    players.repartition(5).write.parquet(path)
    assert L.compact_snapshot(spark, path)
    assert len(LakeFS(spark).data_files(path)) == 1
    assert bag(spark.read.parquet(path).collect()) == bag(players.collect())
    assert not L.compact_snapshot(spark, path)
    empty = f"{scratch()}/formatted/empty"
    os.makedirs(empty)
    assert not L.compact_snapshot(spark, empty)


def test_refresh_selected_days_leaves_other_days(spark, small):
    lake = scratch()
    from courtlake.plans.pipeline import LakePaths, refresh

    full = refresh(spark, small, lake)
    whole = bag(full.collect())
    paths = LakePaths(lake)
    games_files = {d: LakeFS(spark).data_files(f"{paths.formatted('games')}/{d}") for d in ("day=2024-12-18",)}
    again = refresh(spark, small, lake, days=[dt.date(2024, 12, 17)])
    assert bag(again.collect()) == whole
    assert {d: LakeFS(spark).data_files(f"{paths.formatted('games')}/{d}") for d in games_files} == games_files


def test_latest_profile_is_landed(spark, small):
    latest = normalize.latest_profiles(Season(spark, small).raw("player_profiles"))
    assert latest.count() == latest.select("PERSON_ID").distinct().count()
