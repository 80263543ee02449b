"""Profile versions, the profile held on a game's day, and team ratings, on small inputs made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from courtlake.operators import combine, history, participation, ratings
from courtlake.plans import seasonal
from courtlake.plans import sql as check_sql
from courtlake.schemas import RAW_GAME_LOG, RAW_PLAYER_PROFILES

from .conftest import duck
from .helpers import bag


def at(month, day, hour=12):
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def profiles(spark, *rows):
    """Rows of player id, fetch time, team, and optionally a birth date."""
    made = [
        {"PERSON_ID": person, "fetched_at": fetched, "TEAM_ID": team, "FIRST_NAME": "A", "LAST_NAME": str(person), "BIRTHDATE": born[0] if born else None}
        for person, fetched, team, *born in rows
    ]
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_PLAYER_PROFILES.names) for row in made], RAW_PLAYER_PROFILES)


@pytest.fixture(scope="module")
def versions(spark):
    first = profiles(spark, (1, at(6, 1), 10), (1, at(6, 1), 10), (1, at(6, 3), 20), (1, at(6, 4), 20), (2, at(6, 1), 10, "2000-02-29T00:00:00"), (3, at(6, 2), 10))
    later = profiles(spark, (1, at(7, 1), 10), (2, at(7, 1, 8), 10), (4, at(7, 1, 9), 30))
    return history.profile_versions(first, later)


def test_versions_open_on_changes_only(versions):
    found = {(r.player_id, r.version): (r.team_id, r.valid_from, r.valid_to) for r in versions.collect()}
    utc = lambda moment: moment.astimezone().replace(tzinfo=None)
    assert found == {
        (1, 1): (10, utc(at(6, 1)), utc(at(6, 3))),
        (1, 2): (20, utc(at(6, 3)), utc(at(7, 1))),
        (1, 3): (10, utc(at(7, 1)), None),  # back to earlier values
        (2, 1): (10, utc(at(6, 1)), None),
        (3, 1): (10, utc(at(6, 2)), utc(at(7, 1, 8))),  # gone when the later snapshot was taken
        (4, 1): (30, utc(at(7, 1, 9)), None),
    }


def test_each_box_score_meets_the_version_of_its_day(spark, versions):
    days = [dt.date(2025, 5, 31), dt.date(2025, 6, 2), dt.date(2025, 6, 3), dt.date(2025, 6, 30), dt.date(2025, 7, 1), dt.date(2025, 2, 27), dt.date(2025, 3, 1)]
    box = spark.createDataFrame(
        [(g, 10, player, None, None, None, None, None, 5, day) for g, day in enumerate(days) for player in (1, 2, 9)],
        "game_id int, team_id int, player_id int, min string, reb int, ast int, stl int, blk int, pts int, day date",
    )
    games = spark.createDataFrame(
        [(10, "T", "T", g, "", "", 1, 1, "", True, day) for g, day in enumerate(days)],
        "team_id int, team_name string, team_abbreviation string, game_id int, game_date string, matchup string, team_pts int, win int, game_type string, home_game boolean, day date",
    )
    rows = combine.player_games_as_played(box, games, versions).collect()
    assert {(r.player_id, r.day): r.version for r in rows if r.player_id == 1} == {(1, day): version for day, version in zip(days, [1, 1, 2, 2, 3, 1, 1])}
    assert len(rows) == 2 * len(days)
    assert {r.day: r.age for r in rows if r.player_id == 2}[days[5]] == 24 and {r.day: r.age for r in rows if r.player_id == 2}[days[6]] == 25


def test_rows_as_played_are_dealt_out_by_day_once(spark, versions):
    days = [dt.date(2025, 6, day) for day in range(1, 5)]
    box = spark.createDataFrame(
        [(g, team, player, None, None, None, None, None, 5, day) for day in days for g in (1, 2, None) for team, player in ((10, 1), (11, 2), (None, 2))],
        "game_id int, team_id int, player_id int, min string, reb int, ast int, stl int, blk int, pts int, day date",
    )
    # Game 1 of team 10 is listed twice, game 2 not at all, and keys without a value match nothing.
    games = spark.createDataFrame(
        [(team, name, "T", g, "", "", 1, 1, "", True, day) for day in days for team, name, g in ((10, "T", 1), (10, "U", 1), (11, "V", 1), (None, "W", 1), (10, "X", None))],
        "team_id int, team_name string, team_abbreviation string, game_id int, game_date string, matchup string, team_pts int, win int, game_type string, home_game boolean, day date",
    )
    found = combine.player_games_as_played(box, games, versions, combine.day_parts(box, 4))
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    assert bag(found.collect()) == bag(combine.player_games_as_played(box, games, versions).collect())


def solved_directly(games):
    """Ratings from the equations in matrix form; ``games`` are (a, points of a, b, points of b)."""
    teams = sorted({team for a, _, b, _ in games for team in (a, b)})
    number = {team: i for i, team in enumerate(teams)}
    matrix, margins = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    group = {team: team for team in teams}
    for a, pa, b, pb in games:
        i, j = number[a], number[b]
        matrix[[i, j], [i, j]] += 1
        matrix[[i, j], [j, i]] -= 1
        margins[[i, j]] += pa - pb, pb - pa
        group = {team: group[a] if g == group[b] else g for team, g in group.items()}
    played = np.diag(matrix).copy()
    for one in set(group.values()):
        matrix = np.vstack([matrix, [played[i] * (group[team] == one) for team, i in number.items()]])
        margins = np.append(margins, 0)
    return dict(zip(teams, np.linalg.lstsq(matrix, margins, rcond=None)[0]))


def game_log(spark, rows):
    """Rows of game id, team id and points."""
    made = [{"GAME_ID": game, "TEAM_ID": team, "PTS": points} for game, team, points in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in RAW_GAME_LOG.names) for row in made], RAW_GAME_LOG)


def test_ratings_equal_a_direct_solution(spark):
    dice = random.Random(4)
    pairs = [(a, b) for a in range(12) for b in range(a) if dice.random() < 0.4] * 2 + [(100, 101), (100, 101)] + [(i, i + 1) for i in range(200, 215)]
    games = [(a, dice.randrange(80, 120) * 1.0, b, dice.randrange(80, 120) * 1.0) for a, b in pairs]
    rows = [row for i, (a, pa, b, pb) in enumerate(games) for row in ((f"g{i}", a, pa), (f"g{i}", b, pb))]
    # Repeated, one-sided, three-sided, unscored and corrected games.
    rows += rows[:4] + [("x", 1, 90.0), ("y", 1, 1.0), ("y", 2, 2.0), ("y", 3, 3.0), ("z", 1, None), ("z", 2, 5.0), ("w", 1, 5.0), ("w", 1, 6.0), ("w", 2, 5.0)]
    found = {r.team_id: r for r in ratings.team_ratings(game_log(spark, rows)).collect()}
    want = solved_directly(games)
    assert found.keys() == want.keys()
    assert all(abs(found[team].rating - rating) < 1e-7 for team, rating in want.items())
    assert found[100].games == 2 and found[100].avg_margin == pytest.approx(2 * found[100].rating)
    assert ratings.team_ratings(game_log(spark, [])).count() == 0
    even = ratings.team_ratings(game_log(spark, [("a", 1, 9.0), ("a", 2, 9.0)])).collect()
    assert [(r.rating, r.avg_margin) for r in even] == [(0, 0), (0, 0)]


def test_ratings_of_a_season(spark, small):
    scores = defaultdict(lambda: defaultdict(set))
    for row in spark.read.parquet(f"{small}/game_log.parquet").select("GAME_ID", "TEAM_ID", "PTS").collect():
        scores[row.GAME_ID][row.TEAM_ID].add(row.PTS)
    games = []
    for sides in scores.values():
        if len(sides) == 2 and all(len(s) == 1 and None not in s for s in sides.values()):
            (a, pa), (b, pb) = ((team, next(iter(s))) for team, s in sides.items())
            games.append((a, pa, b, pb))
    found = {r.team_id: r.rating for r in seasonal.team_ratings(spark, small).collect()}
    want = solved_directly(games)
    assert found.keys() == want.keys() and all(abs(found[t] - want[t]) < 1e-6 for t in want)


def test_buckets_do_not_depend_on_the_time_zone(spark, small):
    want = bag(seasonal.scoring_over_time(spark, small).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = seasonal.scoring_over_time(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert bag(rows) == want
    assert len({sum(r.rows for r in rows if r.unit == unit) for unit in ("day", "week", "month")}) == 1


DISTINCT_IN_PERIODS = """
WITH played AS (SELECT "day", player_id, game_id FROM usage WHERE pts IS NOT NULL)
SELECT last_day, length, count(DISTINCT player_id) AS players, count(DISTINCT game_id) AS games
FROM (
    SELECT CAST(unnest(generate_series(min("day"), max("day"), INTERVAL 1 DAY)) AS DATE) AS last_day FROM played
) CROSS JOIN (VALUES (7), (30), (90)) AS periods (length)
LEFT JOIN played ON "day" BETWEEN last_day - length + 1 AND last_day
GROUP BY ALL
"""


def test_counts_from_summaries_are_within_five_percent(spark, odd):
    want = {(last, length): counts for last, length, *counts in duck(odd).execute(check_sql.with_relations(DISTINCT_IN_PERIODS)).fetchall()}
    found = {(r.last_day, r.length): [r.players, r.games] for r in seasonal.participation_in_periods(spark, odd).collect()}
    assert found.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(found[key], want[key]))
    none = participation.summarise_days(spark.createDataFrame([], "day date, player_id int, game_id int"))
    assert participation.in_periods(none).count() == 0
