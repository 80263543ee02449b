"""Date histogram and option filters on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtlake.operators.aggregates import date_histogram


@pytest.fixture(scope="module")
def games(spark):
    rows = [("a", "2024-11-04", 10), ("a", "2024-11-06", 20), ("b", "2024-11-19", 5), (None, "2025-02-01", 1)]
    return spark.createDataFrame(rows, "team string, day string, pts int").withColumn("day", F.to_date("day"))


def _buckets(df):
    return {str(row.bucket): row.pts for row in df.collect()}


def test_every_bucket_between_the_first_and_last_is_listed(games):
    weekly = date_histogram(games.where("team is not null"), F.col("day"), F.sum("pts"), "pts", "week")
    assert _buckets(weekly) == {"2024-11-04": 30, "2024-11-11": None, "2024-11-18": 5}
    monthly = date_histogram(games, F.col("day"), F.max("pts"), "pts")
    assert _buckets(monthly) == {"2024-11-01": 20, "2024-12-01": None, "2025-01-01": None, "2025-02-01": 1}


def test_a_given_span_bounds_the_buckets(games):
    span = dt.date(2024, 11, 5), dt.date(2024, 11, 7)
    daily = date_histogram(games, F.col("day"), F.sum("pts"), "pts", "day", span=span)
    assert _buckets(daily) == {"2024-11-05": None, "2024-11-06": 20, "2024-11-07": None}
    none = date_histogram(games.where("false"), F.col("day"), F.sum("pts"), "pts", "year", span=span)
    assert _buckets(none) == {"2024-01-01": None}
    by_team = date_histogram(games.where("team is not null"), F.col("day"), F.sum("pts"), "pts", "month", "team", span)
    assert {(row.team, row.pts) for row in by_team.collect()} == {("a", 30), ("b", 5)}
