"""Column expressions used by the normalisers and the serving layer.

Every function takes and returns :class:`pyspark.sql.Column` and stays inside
Spark's built-in expressions, so whole-stage code generation covers them.
None of them raises on malformed input: ANSI mode turns a failed cast into an
error, so parsing goes through the ``try_`` forms and bad text becomes NULL.
None of them depends on the session time zone either.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Midnight of 1970-01-01 without a zone; offsets from it give zone-free times.
_EPOCH_TEXT = "1970-01-01 00:00:00"

# Strict form of a profile birth date: date, a literal T, then a time.
BIRTHDATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def lenient_int(c: Column) -> Column:
    """Read text or a number as an integer, truncating toward zero.

    Leading zeros are dropped, fractions are cut, and blanks, junk, NaN or an
    out-of-range value give NULL instead of an error. Going through ``double``
    keeps ``"215.5"`` readable (a direct text-to-int try-cast rejects it).
    """
    return c.try_cast("double").try_cast("int")


def as_int(c: Column) -> Column:
    """Narrow a whole number to ``int``; NULL when it does not fit."""
    return c.try_cast("int")


def utc_from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a zone-free UTC timestamp cut to whole seconds."""
    return F.timestamp_add("SECOND", F.floor(ms / F.lit(1000)), F.lit(_EPOCH_TEXT).cast("timestamp_ntz"))


def iso_utc_text(ts_ntz: Column) -> Column:
    """A whole-second UTC timestamp as ``yyyy-MM-ddTHH:mm:ss.000Z`` text."""
    return F.concat(F.translate(ts_ntz.cast("string"), " ", "T"), F.lit(".000Z"))


def iso_utc_instant(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text back as a zone-free UTC timestamp."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_from_key(key: Column) -> Column:
    """A ``YYYYMMDD`` folder key as a date; NULL when it is not a date."""
    return F.try_to_date(key, "yyyyMMdd")


def day_key(day: Column) -> Column:
    """A date as its ``YYYYMMDD`` folder key."""
    return F.date_format(day, "yyyyMMdd")


def win_flag(wl: Column) -> Column:
    """1 when the result is exactly ``W``; 0 otherwise, NULL included."""
    return wl.eqNullSafe(F.lit("W")).cast("int")


def is_home(matchup: Column) -> Column:
    """False when the matchup names the away side (``@``); NULL counts as home."""
    return ~F.coalesce(matchup.contains("@"), F.lit(False))


def season_phase(day: Column, rules: Sequence[tuple[str, dt.date, dt.date]]) -> Column:
    """Label a date by ordered, inclusive ``(label, start, end)`` rules.

    The first matching rule wins, so a short event inside a longer phase must
    come before it. A date that no rule holds gets NULL.
    """
    expr = None
    for label, start, end in rules:
        cond = day.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def birth_date(text: Column) -> Column:
    """Profile birth date; only the full ``yyyy-MM-ddTHH:mm:ss`` form parses.

    A bare date, an empty text, an impossible date or time, or NULL gives NULL.
    """
    full_form = text.rlike(BIRTHDATE_PATTERN)
    time_ok = F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(full_form & time_ok, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def age_years(birth: Column, as_of: dt.date | Column | None = None) -> Column:
    """Whole years completed between ``birth`` and ``as_of`` (default: today)."""
    ref = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return F.floor(F.months_between(ref, birth) / F.lit(12)).cast("int")


def full_name(*parts: Column) -> Column:
    """Join name parts with one space, skipping NULL parts; never NULL."""
    return F.concat_ws(" ", *parts)


def document_id(*keys: Column) -> Column:
    """Serving document id: the keys as decimal text joined by ``_``.

    A NULL key part is skipped, so different keys can share an id.
    """
    return F.concat_ws("_", *[k.cast("string") for k in keys])


def fingerprint(*cols: Column) -> Column:
    """A 64-bit hash of all values that also tells which of them are NULL."""
    return F.xxhash64(*[part for c in cols for part in (c.isNull(), c)])


def is_number_text(text: Column) -> Column:
    """True when a text reads as a number."""
    return text.try_cast("double").isNotNull()
