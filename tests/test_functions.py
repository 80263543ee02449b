"""Column functions on small hand-built rows, including malformed input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtlake.functions import columns as C
from courtlake.operators.normalize import DEFAULT_CALENDAR


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize(
    "text, expected",
    [("0022400001", 22400001), ("215.5", 215), ("-3.9", -3), (" 12 ", 12), ("", None), ("junk", None),
     (None, None), ("99999999999", None)],
)
def test_lenient_int(spark, text, expected):
    assert one(spark, C.lenient_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1999-10-02T00:00:00", dt.date(1999, 10, 2)),
        ("1992-02-29T00:00:00", dt.date(1992, 2, 29)),
        ("1994-12-14", None),
        ("", None),
        (None, None),
        ("2001-02-29T00:00:00", None),
        ("2001-01-01T25:00:00", None),
        ("2001-01-01T00:00:00Z", None),
    ],
)
def test_birth_date_needs_the_full_form(spark, text, expected):
    assert one(spark, C.birth_date, text) == expected


@pytest.mark.parametrize(
    "born, years",
    [(dt.date(2000, 6, 7), 25), (dt.date(2000, 6, 8), 24), (dt.date(1992, 2, 29), 33), (None, None)],
)
def test_age_in_whole_years(spark, born, years):
    assert one(spark, lambda c: C.age_years(c, dt.date(2025, 6, 7)), born, "date") == years


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati", "America/Havana"])
def test_game_date_text_ignores_the_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2024-12-17 00:00:00.123 UTC, with stray milliseconds.
        row = spark.createDataFrame([(1734393600123,)], "ms long").select(
            C.iso_utc_text(C.utc_from_epoch_ms(F.col("ms"))).alias("text"),
            F.to_date(C.utc_from_epoch_ms(F.col("ms"))).alias("day"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.text == "2024-12-17T00:00:00.000Z"
    assert row.day == dt.date(2024, 12, 17)


def test_iso_text_reads_back(spark):
    row = spark.createDataFrame([("2025-01-31T23:59:59.000Z",)], "t string").select(
        C.iso_utc_instant(F.col("t")).cast("string").alias("x")
    ).first()
    assert row.x == "2025-01-31 23:59:59"


@pytest.mark.parametrize("wl, flag", [("W", 1), ("L", 0), (None, 0), ("w", 0)])
def test_win_flag(spark, wl, flag):
    assert one(spark, C.win_flag, wl) == flag


@pytest.mark.parametrize("matchup, home", [("ABC vs. XYZ", True), ("XYZ @ ABC", False), (None, True)])
def test_is_home(spark, matchup, home):
    assert one(spark, C.is_home, matchup) is home


@pytest.mark.parametrize(
    "day, phase",
    [
        (dt.date(2024, 12, 17), "NBA Cup"),
        (dt.date(2024, 12, 18), "Regular Season"),
        (dt.date(2025, 2, 15), "All Star Game"),
        (dt.date(2025, 4, 14), None),
        (dt.date(2025, 4, 19), "Playoffs"),
        (dt.date(2024, 10, 3), None),
    ],
)
def test_first_matching_rule_wins(spark, day, phase):
    assert one(spark, lambda c: C.season_phase(c, DEFAULT_CALENDAR), day, "date") == phase


@pytest.mark.parametrize(("day", "key"), [(dt.date(2025, 3, 1), "20250301"), (None, None)])
def test_day_key_reads_back(spark, day, key):
    day_column = F.lit(day).cast("date")
    found = spark.range(1).select(C.day_key(day_column), C.day_from_key(C.day_key(day_column))).first()
    assert tuple(found) == (key, day)


def test_names_and_document_ids_skip_null_parts(spark):
    df = spark.createDataFrame(
        [(" Ari", "Stone ", 1, 2), (None, "Stone", None, 7), (None, None, 3, None)],
        "first string, last string, g int, p int",
    )
    out = df.select(
        C.full_name(F.col("first"), F.col("last")).alias("name"), C.document_id(F.col("g"), F.col("p")).alias("id")
    ).collect()
    assert [(r.name, r.id) for r in out] == [(" Ari Stone ", "1_2"), ("Stone", "7"), ("", "3")]


def test_utc_date_of_an_instant(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP'2025-01-01 20:30:00' AS ts")
        assert df.select(C.utc_date(F.col("ts")).alias("d")).first().d == dt.date(2025, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
