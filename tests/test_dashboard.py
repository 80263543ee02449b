"""Dashboard laws and brute-force checks of the one-pass jobs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from courtlake.operators import panels as P
from courtlake.operators.aggregates import cascade, facet, top_with_other
from courtlake.operators.filters import Filters
from courtlake.operators.saved_filters import read_states, tag_states
from courtlake.plans import controls, dashboard
from courtlake.plans.season import Season


def test_home_away_shares_sum_to_100(spark, odd):
    rows = dashboard.home_away_wins(spark, odd).collect()
    assert len(rows) <= 2
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9


def test_approximate_counts_stay_within_five_percent(spark, odd):
    exact = {r.country: r.players for r in dashboard.players_by_country(spark, odd).collect()}
    approx = {r.country: r.players for r in dashboard.approx_players_by_country(spark, odd).collect()}
    for country, n in approx.items():
        if country in exact:
            assert abs(n - exact[country]) <= 0.05 * exact[country]
    exact_goal = dashboard.win_goal(spark, odd).first().wins
    approx_goal = dashboard.approx_win_goal(spark, odd).first().wins
    assert abs(approx_goal - exact_goal) <= 0.05 * exact_goal


def made_up_states(rows, like):
    """Saved states with every kind of selection, drawn from the values that ``rows`` hold."""
    dice = random.Random(3)
    held = {field: [r[field] for r in rows] for field in ("team_name", "game_type", "home_game", "player_name", "height", "country")}

    def some(field):
        picked = dice.choices(held[field], k=dice.choice([1, 2, 30])) if dice.random() < 0.4 else dice.choice([None, []])
        return picked + picked[:1] if picked else picked  # a value selected twice counts once

    for number in range(60):
        age, experience = sorted(dice.choices(range(18, 42), k=2)), sorted(dice.choices(range(0, 20), k=2))
        period = [dt.datetime(2024, 12, 17), dt.datetime(2025, 2, 1, 12)]
        made = {
            "state_id": number,
            "saved_at": period[0],
            **{column: some(field) for column, field in zip(("team_names", "game_types", "player_names", "heights", "countries", "home_game"), ("team_name", "game_type", "player_name", "height", "country", "home_game"))},
            "age_min": age[0],
            "age_max": age[1],
            "exp_min": experience[0],
            "exp_max": experience[1],
            "period_start": dice.choice([None, period[0]]),
            "period_end": dice.choice([None, period[1]]),
        }
        yield tuple(made[column] for column in like.columns)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_saved_states_match_one_filter_at_a_time(spark, odd, max_broadcast):
    season = Season(spark, odd)
    usage = season.player_games().cache()
    saved = season.raw("filter_states")
    made = spark.createDataFrame(list(made_up_states(usage.limit(500).collect(), saved)), saved.schema)
    for states in (saved, made):
        tagged = tag_states(usage, states, max_broadcast)
        assert tagged.columns == [*usage.columns, "state_id"]
        found = {r.state_id: (r.n, r.pts) for r in tagged.groupBy("state_id").agg(F.count("*").alias("n"), F.sum("pts").alias("pts")).collect()}
        passed = [(state_id, F.when(filters.predicate(), 1)) for state_id, filters in read_states(states)]
        want = usage.agg(*(F.struct(F.count(ok), F.sum(ok * F.col("pts"))).alias(str(state_id)) for state_id, ok in passed)).first().asDict()
        assert found == {int(state_id): tuple(both) for state_id, both in want.items() if both[0]}
        assert len(found) > 10
    assert tag_states(usage, saved.limit(0), max_broadcast).count() == 0
    usage.unpersist()


def test_other_row_counts_distinct_values_not_a_sum(spark):
    # Made-up rows: value 1 sits in two small groups.
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("c", 1), ("d", 1), (None, 9)], "k string, v int"
    )
    rows = {(r.k, r.is_other): r["count"] for r in top_with_other(df, "k", "v", k=2).collect()}
    assert rows == {("a", False): 3, ("b", False): 2, (None, True): 1}


def test_no_other_row_when_nothing_remains(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert [r.is_other for r in top_with_other(df, "k", "v", k=5).collect()] == [False, False]


def test_exclude_keeps_nulls(spark):
    df = spark.createDataFrame([("USA",), ("usa",), (None,), ("France",)], "country string")
    f = Filters(country=("USA",), exclude=frozenset({"country"}))
    kept = df.where(f.control("country")).collect()
    assert sorted((r.country or "") for r in kept) == ["", "France", "usa"]


def test_period_bounds_are_inclusive_utc_instants(spark):
    df = spark.createDataFrame(
        [("2025-01-01T00:00:00.000Z",), ("2024-12-31T23:59:59.000Z",), ("2025-01-31T23:59:59.000Z",), (None,)],
        "game_date string",
    )
    f = Filters(period_start=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), period_end="2025-01-31 23:59:59.999")
    assert sorted(r.game_date for r in df.where(f.predicate()).collect()) == [
        "2025-01-01T00:00:00.000Z",
        "2025-01-31T23:59:59.000Z",
    ]


def test_cascade_equals_separate_option_lists(spark, small):
    lists = {(r.control, r.value): r.rows for r in controls.cascade_options(spark, small).collect()}
    for number, job in [(0, controls.team_name_options), (5, controls.height_options), (2, controls.home_game_options)]:
        for r in job(spark, small).collect():
            assert lists[(number, str(r[0]).lower() if isinstance(r[0], bool) else r[0])] == r.rows


def test_search_is_case_insensitive_prefix(spark):
    df = spark.createDataFrame([("Stonebridge Otters",), ("STONE",), (" Stone",), ("Oakstone",)], "team_name string")
    got = sorted(r.team_name for r in facet(df, "team_name", prefix="st").collect())
    assert got == ["STONE", "Stonebridge Otters"]


def test_cascade_guards_and_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("b", None), (None, 2)], "x string, y int")
    out = cascade(df, [(0, F.col("x"), F.lit(True)), (1, F.col("y").cast("string"), F.col("x") == "a")])
    assert {(r.control, r.value): r.rows for r in out.collect()} == {(0, "a"): 1, (0, "b"): 1, (1, "1"): 1}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_panels_do_not_depend_on_session_time_zone(spark, small, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [tuple(r) for r in dashboard.points_by_month(spark, small).orderBy("player_name", "month").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = [tuple(r) for r in dashboard.points_by_month(spark, small).orderBy("player_name", "month").collect()]
    spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want


def test_dashboard_panels_holds_every_panel(spark, small):
    panels = {r.panel for r in dashboard.dashboard_panels(spark, small).select("panel").distinct().collect()}
    assert panels == {
        "points_leaders", "assists_leaders", "rebounds_leaders", "most_experienced", "players_by_country",
        "home_away_wins", "team_wins", "points_by_month", "win_goal",
    }


def test_win_goal_is_one_row_even_when_empty(spark):
    empty = spark.createDataFrame([], "win int, game_type string, game_id int")
    rows = P.win_goal(empty).collect()
    assert [(r.wins, r.goal, r.progress) for r in rows] == [(0, 45, 0.0)]


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_results_do_not_depend_on_ansi_mode(spark, odd, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = sorted((tuple(r) for r in dashboard.players_by_country(spark, odd).collect()), key=repr)
        rows = Season(spark, odd).players().where(F.col("age").isNull()).count()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == sorted((tuple(r) for r in dashboard.players_by_country(spark, odd).collect()), key=repr)
    assert rows == Season(spark, odd).players().where(F.col("age").isNull()).count()
