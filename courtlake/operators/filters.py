"""Dashboard filter context: eight chained controls plus a time range.

The dashboard's controls run in a fixed order. An option list or slider of
one control sees the selections of the controls before it (a hierarchical
chain); a panel sees every control, the time range and its own filter, all
AND-ed into one predicate so Catalyst can push it into the scan.

Selections are matched exactly as written: case and blanks matter and a NULL
value never matches. An empty selection filters nothing. A range is inclusive
and a NULL value fails it. Rows without a ``game_date`` never show, because
the time field must exist for a row to be in any time range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions.columns import iso_utc_instant

# The controls in chain order: (field, kind). "options" is a multi-select,
# "range" an inclusive slider.
CONTROLS: tuple[tuple[str, str], ...] = (
    ("team_name", "options"),
    ("game_type", "options"),
    ("home_game", "options"),
    ("player_name", "options"),
    ("age", "range"),
    ("height", "options"),
    ("country", "options"),
    ("season_exp", "range"),
)

CONTROL_INDEX = {name: i for i, (name, _) in enumerate(CONTROLS)}

# Controls on columns that come from the player table only.
PLAYER_CONTROLS = ("player_name", "age", "height", "country", "season_exp")

# The saved default state: ages 20 to 40 and 1 to 21 seasons of experience.
DEFAULT_AGE = (20, 40)
DEFAULT_EXPERIENCE = (1, 21)


def _utc_ntz(value: dt.datetime | str) -> Column:
    """A UTC instant as a zone-free timestamp literal."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def exists(column: str) -> Column:
    """The field holds a value; zero counts as a value."""
    return F.col(column).isNotNull()


def equals(column: str, value) -> Column:
    return F.col(column) == F.lit(value)


def any_of(column: str, values: Iterable) -> Column:
    return F.col(column).isin(list(values))


def in_range(column: str, lo, hi) -> Column:
    """Inclusive range; NULL fails."""
    return F.col(column).between(F.lit(lo), F.lit(hi))


def options(column: str, selected: Sequence, exclude: bool = False, required: bool = False) -> Column | None:
    """Multi-select filter. Empty selects all; ``exclude`` keeps NULL values unless ``required`` asks for a value.

    ``required`` without a selection keeps the rows that have a value, and with ``exclude`` those that have none.
    """
    if not selected:
        return (~exists(column) if exclude else exists(column)) if required else None
    hit = F.col(column).isin(list(selected))
    chosen = ~F.coalesce(hit, F.lit(False)) if exclude else hit
    return chosen & exists(column) if required else chosen


def in_period(start: dt.datetime | str | None = None, end: dt.datetime | str | None = None) -> Column:
    """``game_date`` exists and, read as a UTC instant, lies within the bounds."""
    cond = F.col("game_date").isNotNull()
    if start is not None or end is not None:
        instant = iso_utc_instant(F.col("game_date"))
        if start is not None:
            cond = cond & (instant >= _utc_ntz(start))
        if end is not None:
            cond = cond & (instant <= _utc_ntz(end))
    return cond


def _and(conds: Iterable[Column | None]) -> Column:
    out = None
    for c in conds:
        if c is None:
            continue
        out = c if out is None else out & c
    return out if out is not None else F.lit(True)


@dataclass(frozen=True)
class Filters:
    """State of the eight controls and the time range.

    ``Filters()`` selects everything (but still requires ``game_date``);
    ``Filters.default()`` is the dashboard's saved default state.
    """

    team_name: tuple = ()
    game_type: tuple = ()
    home_game: tuple = ()
    player_name: tuple = ()
    age: tuple | None = None
    height: tuple = ()
    country: tuple = ()
    season_exp: tuple | None = None
    period_start: dt.datetime | str | None = None
    period_end: dt.datetime | str | None = None
    exclude: frozenset = field(default_factory=frozenset)
    required: frozenset = field(default_factory=frozenset)  # option controls whose field must hold a value

    @classmethod
    def default(cls) -> Filters:
        return cls(age=DEFAULT_AGE, season_exp=DEFAULT_EXPERIENCE)

    def with_(self, **changes) -> Filters:
        return replace(self, **changes)

    def control(self, name: str) -> Column | None:
        """Predicate of one control, or None when it selects everything."""
        kind = CONTROLS[CONTROL_INDEX[name]][1]
        value = getattr(self, name)
        if kind == "range":
            return None if value is None else in_range(name, value[0], value[1])
        return options(name, value, exclude=name in self.exclude, required=name in self.required)

    def before(self, name: str) -> Column:
        """What the option list of control ``name`` sees: earlier controls and the time range."""
        upto = CONTROL_INDEX[name]
        return _and([in_period(self.period_start, self.period_end)] + [self.control(n) for n, _ in CONTROLS[:upto]])

    def predicate(self) -> Column:
        """Every control and the time range."""
        return _and([in_period(self.period_start, self.period_end)] + [self.control(n) for n, _ in CONTROLS])

    def player_side(self) -> Column | None:
        """The controls that test only player attributes, or None when none selects."""
        conds = [self.control(n) for n in PLAYER_CONTROLS]
        conds = [c for c in conds if c is not None]
        return _and(conds) if conds else None

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate())
