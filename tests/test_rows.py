"""Repeated rows are settled without moving the rows that have no repeat."""

from pyspark.sql import DataFrame

from courtlake.operators import normalize
from courtlake.operators import rows as R
from courtlake.schemas import RAW_BOX_SCORES

from .helpers import bag


def test_only_rows_with_repeated_keys_are_settled(spark, monkeypatch):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (1, 2, "b"), (1, 2, "c"), (None, None, "d"), (None, None, "d"), (3, 3, None)],
        "game int, player int, text string",
    )
    met = []

    def settle(rows: DataFrame) -> DataFrame:
        met.append(rows.count())
        return rows.distinct()

    want = bag(df.distinct().collect())
    assert bag(R.settle_repeats(df, ("game", "player"), settle).collect()) == want
    assert met == [6]
    # With too many repeated keys to send around, all rows are settled together.
    monkeypatch.setattr(R, "MAX_REPEATED_KEYS", 1)
    assert bag(R.settle_repeats(df, ("game", "player"), settle).collect()) == want
    assert met == [6, 7]


def test_versions_of_a_box_score_are_told_apart_by_raw_columns_that_do_not_travel(spark):
    """Made-up versions: equal typed columns, but a value has moved from one raw column to its neighbour."""
    base = {"GAME_ID": "0022400001", "PLAYER_ID": 7, "TEAM_ID": 1, "MIN": "10:00", "PTS": 3.0, "day": "20241217"}
    versions = [base | {"FGM": 1.0}, base | {"FGA": 1.0}, base | {"FGM": 1.0}, base | {"PTS": 3.5, "FGM": 1.0}]
    raw = spark.createDataFrame([tuple(v.get(c) for c in RAW_BOX_SCORES.fieldNames()) for v in versions], RAW_BOX_SCORES)
    for stored in (False, True):
        box = normalize.normalize_box_scores(raw, stored=stored)
        assert [row.pts for row in box.collect()] == [3, 3, 3]
    plan = normalize.normalize_box_scores(raw).select("day")._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("RepartitionByExpression") :].splitlines()[1]
    assert "AS day" in dealt and "AS pts" not in dealt and "COMMENT#" not in dealt.split("xxhash64")[0]
