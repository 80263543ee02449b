"""Expected points: their error against a plain forecast, and what may enter them. Small inputs are made up for the tests."""

import datetime as dt
from collections import defaultdict

import pytest

from courtlake.operators.forecast import PRIOR_POINTS, expected_points
from courtlake.plans import seasonal
from courtlake.schemas import RAW_BOX_SCORES

DAYS = ["20250227", "20250228", "20250301", "20250302"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_error_is_well_below_that_of_players_means(spark, request, folder):
    folder = request.getfixturevalue(folder)
    form = sorted(seasonal.scoring_form(spark, folder).collect(), key=lambda row: row.day)
    found = {(row.game_id, row.player_id): row for row in seasonal.project_player_points(spark, folder).collect()}
    by_day, earlier, everyone = defaultdict(list), defaultdict(list), []
    for row in form:
        by_day[row.day].append(row)
    errors, plain_errors = [], []
    for day, rows in by_day.items():
        for row in rows if day >= dt.date(2025, 3, 1) else []:
            known = earlier[row.player_id] or everyone
            plain_errors.append((row.pts - sum(known) / len(known)) ** 2)
            forecast = found.pop((row.game_id, row.player_id))
            assert (forecast.player_name, forecast.day, forecast.pts) == (row.player_name, row.day, row.pts)
            errors.append((row.pts - forecast.predicted_pts) ** 2)
        for row in rows:
            earlier[row.player_id].append(row.pts)
            everyone.append(row.pts)
    assert errors and not found
    assert sum(errors) <= 0.8 * sum(plain_errors)


def forecasts(spark, *rows):
    """Forecasts for rows of day, game, player, position at the start and points."""
    names = ("day", "GAME_ID", "PLAYER_ID", "START_POSITION", "PTS")
    made = [dict(zip(names, row), landed_at=dt.datetime(2025, 4, 1)) for row in rows]
    box = spark.createDataFrame([tuple(row.get(name) for name in RAW_BOX_SCORES.names) for row in made], RAW_BOX_SCORES)
    log = spark.createDataFrame([(day,) for day in DAYS], "day string")
    players = spark.createDataFrame([(n, f"P{n}") for n in range(1, 5)], "player_id int, player_name string")
    return {(r.game_id, r.player_id): r.predicted_pts for r in expected_points(box, log, players, dt.date(2025, 2, 27)).collect()}


def test_only_earlier_days_enter(spark):
    rows = [
        (DAYS[0], "1", 1, "G", 20.0), (DAYS[0], "1", 2, "", 6.0), (DAYS[0], "1", 3, None, None),
        (DAYS[1], "2", 1, None, 8.0), (DAYS[1], "2", 2, "C", 10.0), (DAYS[1], "3", 1, "G", 30.0),
        (DAYS[2], "4", 1, "G", 9.0), (DAYS[2], "4", 4, "", 2.0),
    ]
    found = forecasts(spark, *rows)
    assert found[1, 1] == found[1, 2] == 0  # nothing is known on the first day
    assert (1, 3) not in found  # did not play
    # Starters have a mean of 20 so far, substitutes of 6; both games of a day see the same past.
    assert found[2, 1] == pytest.approx(6) and found[3, 1] == pytest.approx(20)
    assert found[4, 4] == pytest.approx(7)  # without games: the mean of substitutes
    assert found[4, 1] == pytest.approx(20 * (58 + PRIOR_POINTS) / (2 * 20 + 7 + PRIOR_POINTS))
    changed = forecasts(spark, *((*row[:4], 50.0) if row[0] == DAYS[1] else row for row in rows))
    assert {key for key in found if found[key] != changed[key]} == {(4, 1), (4, 4)}


def test_no_games(spark):
    assert forecasts(spark) == {}
