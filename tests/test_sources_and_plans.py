"""Season source, schema checks and properties of the physical plans."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from courtlake.plans import dashboard, quality
from courtlake.schemas import RAW_GAME_LOG
from courtlake.sources import lookup as K
from courtlake.sources.lake import read_table, write_table


def _season_service(row):
    # A made-up stats service: two team-game rows per season, and one season that always fails.
    if row["season"] == "2019-20":
        raise ConnectionError("season unavailable")
    return pd.DataFrame(
        [
            {"SEASON_ID": "2" + row["season"][:4], "TEAM_ID": 1, "GAME_ID": "0000000001", "day": "20241022"},
            {"SEASON_ID": "2" + row["season"][:4], "TEAM_ID": 2, "GAME_ID": "0000000001", "day": "20241022"},
        ]
    )


def test_game_log_source_reads_every_season_and_reports_failures(spark):
    result = K.read_game_log(
        spark, _season_service, ["2023-24", "2024-25", "2019-20"], RAW_GAME_LOG, retry_delay=0.0
    ).cache()
    rows = K.looked_up_rows(result, RAW_GAME_LOG).collect()
    assert sorted({r.SEASON_ID for r in rows}) == ["22023", "22024"] and len(rows) == 4
    failed = K.failed_keys(result).collect()
    assert [(r.lookup_key, r.lookup_attempts) for r in failed] == [("2019-20", 5)]
    result.unpersist()


def test_dashboard_plans_stay_in_the_jvm(spark, small):
    plan = dashboard.points_leaders(spark, small)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_day_filters_prune_partitions(spark, small):
    path = f"{tempfile.mkdtemp(prefix='courtlake-test-')}/usage/player_games"
    rows = spark.read.parquet(f"{small}/box_scores.parquet").select("GAME_ID", "day")
    write_table(rows, path)
    picked = spark.read.parquet(path).where(F.col("day") == 20241217)
    scan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in scan and "20241217" in scan
    assert read_table(spark, path).select("day").distinct().count() == rows.select("day").distinct().count()


def test_miscased_key_field_fails_the_schema_check(spark, small, tmp_path):
    for name in quality.RAW_KEY_FIELDS:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert not any(row.failed for row in quality.validate_raw_schemas(spark, str(tmp_path)).collect())
    log = spark.read.parquet(f"{small}/game_log.parquet").withColumnRenamed("GAME_ID", "game_id")
    log.write.mode("overwrite").parquet(f"{tmp_path}/game_log.parquet")
    with pytest.raises(quality.RawSchemaError, match="game_log.GAME_ID"):
        quality.validate_raw_schemas(spark, str(tmp_path))
