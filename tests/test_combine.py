"""Normalisers and the combine join on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from courtlake.operators import combine, normalize
from courtlake.schemas import PLAYER_GAMES_COLUMNS, RAW_BOX_SCORES, RAW_GAME_LOG, RAW_PLAYER_PROFILES

from .helpers import bag

T0 = dt.datetime(2024, 12, 18, 4, 0, 0)
T1 = dt.datetime(2024, 12, 25, 4, 0, 0)


def game(team, gid, day, matchup, wl, pts=100.0, landed=T0, name="Harbor Gulls"):
    ms = int(dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return ("22024", team, "HBG", name, gid, ms, matchup, wl, 240, pts, 0.5, 3.0, day, landed)


def box(team, pid, gid, day, pts, landed=T0):
    return (gid, team, "HBG", pid, "x", "G", "", "30:00", 1.0, 2.0, 3.0, 4.0, 1.0, 0.0, 1.0, 2.0, pts, 1.0, day, landed)


def profile(pid, first, last, fetched, team=101, birth="2000-01-01T00:00:00", exp=3.0):
    return (pid, first, last, None, birth, "France", "6-8", "215", exp, "7", "Guard", "Active", team, "Harbor", "Gulls",
            "HBG", fetched)


def frames(spark):
    games = spark.createDataFrame(
        [
            game(101, "0022400001", "20241217", "HBG vs. MSF", "W"),
            game(101, "0022400001", "20241217", "HBG vs. MSF", "W"),  # repeated delivery
            game(102, "0022400001", "20241217", "MSF @ HBG", "L"),
            game(101, "0022400002", "20241218", "HBG @ MSF", None),  # no box scores on this day
        ],
        RAW_GAME_LOG,
    )
    boxes = spark.createDataFrame(
        [
            box(101, 1, "0022400001", "20241217", 10.0),
            box(101, 1, "0022400001", "20241217", 10.0, landed=T1),  # same row landed again
            box(101, 1, "0022400001", "20241217", 12.0, landed=T1),  # a correction
            box(102, 2, "0022400001", "20241217", None),  # did not play
            box(103, 3, "0022400001", "20241217", 7.0),  # unknown team for this game
            box(101, 9, "0022400001", "20241217", 5.0),  # no profile
            box(101, 1, "0022400003", "20241219", 8.0),  # no game rows on this day
        ],
        RAW_BOX_SCORES,
    )
    fetched = dt.datetime(2025, 6, 7, 2, 0, 0)
    profiles = spark.createDataFrame(
        [
            profile(1, "Ari", "Stone", fetched),
            profile(1, "Ari", "Stone", fetched + dt.timedelta(days=1), team=102, exp=4.0),  # later fetch wins
            profile(2, None, "Lee", fetched, birth="2000-01-01"),
            profile(3, None, None, fetched),
        ],
        RAW_PLAYER_PROFILES,
    )
    g = normalize.normalize_games(games, normalize.DEFAULT_CALENDAR)
    b = normalize.normalize_box_scores(boxes)
    p = normalize.normalize_players(profiles, dt.date(2025, 6, 7))
    return g, b, p


def test_normalisers_drop_repeats_and_keep_corrections(spark):
    g, b, p = frames(spark)
    assert g.count() == 3
    assert sorted(r.pts for r in b.where("player_id = 1 AND game_id = 22400001").collect()) == [10, 12]
    players = {r.player_id: r for r in p.collect()}
    assert players[1].team_id == 102 and players[1].season_exp == 4
    assert players[2].player_name == "Lee" and players[2].age is None
    assert players[3].player_name == ""
    assert players[1].age == 25


def test_combine_keeps_unmatched_games_and_drops_unknown_players(spark):
    g, b, p = frames(spark)
    out = combine.player_games(b, g, p)
    assert tuple(out.columns) == PLAYER_GAMES_COLUMNS
    rows = out.collect()
    assert {r.day for r in rows} == {dt.date(2024, 12, 17)}
    assert 9 not in {r.player_id for r in rows}
    lonely = [r for r in rows if r.player_id == 3]
    assert len(lonely) == 1 and lonely[0].team_id is None and lonely[0].game_date is None
    traded = [r for r in rows if r.player_id == 1]
    assert {r.team_id for r in traded} == {101} and {r.game_type for r in traded} == {"NBA Cup"}
    assert len(rows) == 4


def test_day_reports(spark):
    g, b, p = frames(spark)
    assert [r.day for r in combine.complete_days(b, g).collect()] == [dt.date(2024, 12, 17)]
    assert [r.day for r in combine.missing_days(g, b).collect()] == [dt.date(2024, 12, 18)]
    incomplete = {(r.day, r.missing) for r in combine.incomplete_days(g, b).collect()}
    assert incomplete == {(dt.date(2024, 12, 18), "box_scores"), (dt.date(2024, 12, 19), "games")}
    unmatched = combine.unmatched_game_rows(b, g, p).collect()
    assert [(r.team_id, r.player_id, r.box_rows) for r in unmatched] == [(103, 3, 1)]
    dropped = combine.dropped_unknown_players(b, g, p).collect()
    assert [(r.player_id, r.box_rows) for r in dropped] == [(9, 1)]


def test_result_does_not_depend_on_partitioning(spark):
    g, b, p = frames(spark)
    one = sorted(map(tuple, combine.player_games(b.repartition(1), g.repartition(3), p).collect()), key=repr)
    other = sorted(map(tuple, combine.player_games(b.repartition(7), g, p.repartition(2)).collect()), key=repr)
    assert one == other


def test_lenient_casts_never_raise(spark):
    g, b, p = frames(spark)
    bad = spark.createDataFrame(
        [profile(4, "Bo", "Dee", dt.datetime(2025, 6, 7), birth="1990-13-40T00:00:00")], RAW_PLAYER_PROFILES
    ).withColumn("WEIGHT", F.lit("heavy"))
    row = normalize.normalize_players(bad, dt.date(2025, 6, 7)).first()
    assert row.age is None and row.weight is None


def test_box_scores_are_dealt_out_once_for_their_comparison_and_players(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        box = normalize.normalize_box_scores(spark.createDataFrame([], RAW_BOX_SCORES))
        players = spark.range(9).select(F.col("id").cast("int").alias("player_id"))
        plan = box.join(players, "player_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # one for the box scores, one for the players


def test_rows_of_a_day_lie_together_for_writing(spark):
    """Without AQE, which would merge these few rows into one task anyway."""
    days = [dt.date(2024, 12, day) for day in range(1, 9)]
    box = spark.createDataFrame(
        [(game, 7, player, None, 1, 2, 3, 4, 5, day) for day in days for game in range(6) for player in (1, 2)],
        "game_id int, team_id int, player_id int, min string, reb int, ast int, stl int, blk int, pts int, day date",
    )
    games = spark.createDataFrame(
        [(7, "Gulls", "HBG", game, "", "", 9, 1, "", True, day) for day in days for game in range(5)],
        "team_id int, team_name string, team_abbreviation string, game_id int, game_date string, matchup string, team_pts int,"
        " win int, game_type string, home_game boolean, day date",
    )
    players = spark.createDataFrame(
        [(1, "Ari Stone", "G", 25, "6-8", 215, "France", 3), (2, "Lee", "G", 25, "6-8", 215, "France", 3)],
        "player_id int, player_name string, position string, age int, height string, weight int, country string, season_exp int",
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows_together, most in ((12, 1), (5, 3)):
            together = combine.player_games(box, games, players, parts=combine.day_parts(box, rows_together))
            tasks = together.select("day", F.spark_partition_id().alias("task")).distinct().groupBy("day").count().collect()
            assert len(tasks) == len(days) and max(row[1] for row in tasks) <= most
            assert bag(together.collect()) == bag(combine.player_games(box, games, players).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
