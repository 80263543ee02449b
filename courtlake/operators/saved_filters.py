"""Evaluate many saved dashboard filter states in one pass over the data.

The states are indexed by the values they select. A state is filed under each
value of one of its option lists, the one that usually keeps the fewest rows,
and a state without any selection under an empty key. A row looks up the few
values it holds, so it meets each state at most once, and only states that can
keep it; their other conditions are then compared column by column. The plan
has one scan and the same size however many states there are.

The index is broadcast while its size allows; beyond that Spark picks the
join, and adaptive execution splits its large keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions.columns import iso_utc_instant
from courtlake.operators.filters import Filters
from courtlake.sources.workspace import checkpointed

MAX_STATES = 100_000
# Selected values in a broadcast index, repeats counted: some 100 MB of text.
MAX_BROADCAST_VALUES = 2_000_000

# Option lists of a state and the fields they test, the most selective ones first.
_LISTS = {
    "player_names": "player_name",
    "team_names": "team_name",
    "countries": "country",
    "heights": "height",
    "game_types": "game_type",
    "home_game": "home_game",
}


def _utc(micros: int | None) -> dt.datetime | None:
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def read_states(states: DataFrame, max_states: int = MAX_STATES) -> list[tuple[int, Filters]]:
    """Saved filter states as ``(state_id, Filters)`` pairs, in id order, to open them one at a time.

    An empty or NULL list selects everything; slider bounds are inclusive;
    the optional period bounds are instants, read zone-free as UTC.
    """
    rows = (
        states.select(
            "state_id",
            *_LISTS.keys(),
            "age_min",
            "age_max",
            "exp_min",
            "exp_max",
            F.unix_micros("period_start").alias("period_start"),
            F.unix_micros("period_end").alias("period_end"),
        )
        .orderBy("state_id")
        .limit(max_states + 1)
        .collect()
    )
    if len(rows) > max_states:
        raise ValueError(f"more than {max_states} saved filter states")
    out = []
    for r in rows:
        lists = {field: tuple(r[col] or ()) for col, field in _LISTS.items()}
        out.append(
            (
                r.state_id,
                Filters(
                    **lists,
                    age=(r.age_min, r.age_max),
                    season_exp=(r.exp_min, r.exp_max),
                    period_start=_utc(r.period_start),
                    period_end=_utc(r.period_end),
                ),
            )
        )
    return out


def _utc_ntz(instant: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz"))


def index_states(states: DataFrame) -> DataFrame:
    """``_field, _value, _state``: every saved state under the values by which rows find it."""
    selected = {field: F.when(F.size(column) > 0, F.col(column)) for column, field in _LISTS.items()}
    field = F.coalesce(*(F.when(values.isNotNull(), F.lit(name)) for name, values in selected.items()), F.lit(""))
    keys = F.coalesce(*(values.cast("array<string>") for values in selected.values()), F.array(F.lit("")))
    # The list that a state is filed under needs no second look, so it is left out of its conditions.
    conditions = F.struct(
        F.col("state_id").cast("bigint").alias("state_id"),
        *(F.when(field != name, values).alias(name) for name, values in selected.items()),
        "age_min",
        "age_max",
        "exp_min",
        "exp_max",
        _utc_ntz("period_start").alias("period_start"),
        _utc_ntz("period_end").alias("period_end"),
    )
    filed = states.select(field.alias("_field"), F.array_distinct(keys).alias("_values"), conditions.alias("_state"))
    return filed.select("_field", F.explode("_values").alias("_value"), "_state")


def _keeps(state: Column) -> Column:
    """Whether a row passes the conditions of the state beside it; a NULL value fails every selection and range."""
    instant = F.col("_instant")
    tests = [state[name].isNull() | F.array_contains(state[name], F.col(name)) for name in _LISTS.values()]
    tests += [
        F.col("age").between(state["age_min"], state["age_max"]),
        F.col("season_exp").between(state["exp_min"], state["exp_max"]),
        state["period_start"].isNull() | (instant >= state["period_start"]),
        state["period_end"].isNull() | (instant <= state["period_end"]),
    ]
    return reduce(and_, tests)


def tag_states(df: DataFrame, states: DataFrame, max_broadcast: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """Rows of ``df`` with a ``state_id`` column, once per saved state they pass."""
    index = checkpointed(index_states(states))
    held = sum((F.greatest(F.size(f"_state.{name}"), F.lit(0)) for name in _LISTS.values()), F.lit(1))
    if (index.agg(F.sum(held)).first()[0] or 0) <= max_broadcast:
        index = F.broadcast(index)
    held_values = [(F.lit(name), F.col(name).cast("string")) for name in _LISTS.values()]
    keys = F.array(*(F.struct(field.alias("_field"), value.alias("_value")) for field, value in [*held_values, (F.lit(""), F.lit(""))]))
    rows = df.where(F.col("game_date").isNotNull()).withColumn("_instant", iso_utc_instant(F.col("game_date")))
    met = rows.withColumn("_keys", keys).select("*", F.inline("_keys")).join(index, ["_field", "_value"]).where(_keeps(F.col("_state")))
    return met.select(*df.columns, "_state.state_id")
