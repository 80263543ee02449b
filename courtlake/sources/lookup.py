"""Keyed lookups against a remote stats service, run on the executors.

The caller supplies ``fetch(key_row) -> pandas.DataFrame``, the one piece of
per-request code (an HTTP client, say). Keys are spread over tasks and each
task calls ``fetch`` for its keys with Arrow-batched ``mapInPandas``: up to
``attempts`` tries ``retry_delay`` seconds apart, then a pause before the
next key. A key that still fails is not lost silently: it comes back as a
failure record with its last error, so the run can report and retry it.

Task retries and repeated actions would repeat the requests, so callers
should land the result once (:func:`land_lookup`) before splitting rows from
failures. The request rate of a run is at most ``partitions / pause``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetch = Callable[[dict], "pd.DataFrame | None"]

STATUS_FIELDS = [
    T.StructField("lookup_key", T.StringType()),
    T.StructField("lookup_ok", T.BooleanType()),
    T.StructField("lookup_attempts", T.IntegerType()),
    T.StructField("lookup_error", T.StringType()),
]


def lookup_by_key(
    keys: DataFrame,
    key: str,
    fetch: Fetch,
    schema: T.StructType,
    attempts: int = 5,
    retry_delay: float = 3.0,
    pause: float = 0.0,
    first_row: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Expand every key row into the rows ``fetch`` returns for it.

    Output: the ``schema`` fields of each returned row, plus ``lookup_key``
    (the key as text), ``lookup_ok``, ``lookup_attempts`` and
    ``lookup_error``. A failed key gives one row with ``lookup_ok`` false and
    NULL response fields. With ``first_row`` only the first returned row of
    each response is kept.
    """
    out_schema = T.StructType(list(schema.fields) + STATUS_FIELDS)
    names = schema.fieldNames()

    # The helpers are nested so that the task function carries them with it:
    # executors need pandas, not this package, to run a lookup.
    def call(row: dict):
        error = None
        for attempt in range(1, attempts + 1):
            try:
                return fetch(row), attempt, None
            except Exception as exc:  # the service may fail in any way; the error is reported
                error = f"{type(exc).__name__}: {exc}"
                if attempt < attempts:
                    time.sleep(retry_delay)
        return None, attempts, error

    def conform(pdf: pd.DataFrame) -> pd.DataFrame:
        # Fields a response lacks go out as untyped NULLs, not NaN floats, so Arrow can cast them.
        for name in names:
            if pdf[name].isna().all():
                pdf[name] = pd.Series([None] * len(pdf), dtype=object, index=pdf.index)
        return pdf

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row in batch.to_dict("records"):
                response, tries, error = call(row)
                key_text = str(row[key])
                if error is not None:
                    failed = pd.DataFrame([{n: None for n in names}])
                    failed = failed.assign(lookup_key=key_text, lookup_ok=False, lookup_attempts=tries, lookup_error=error)
                    parts.append(failed)
                elif response is not None and len(response):
                    got = response.head(1) if first_row else response
                    got = got.reindex(columns=names).assign(
                        lookup_key=key_text, lookup_ok=True, lookup_attempts=tries, lookup_error=None
                    )
                    parts.append(got)
                if pause:
                    time.sleep(pause)
            if parts:
                yield conform(pd.concat(parts, ignore_index=True))

    spread = keys.repartition(partitions) if partitions else keys
    return spread.mapInPandas(run, out_schema)


def land_lookup(result: DataFrame, path: str) -> None:
    """Write a lookup result once, so that splitting it does not call the service again."""
    result.write.mode("overwrite").parquet(path)


def looked_up_rows(result: DataFrame, schema: T.StructType) -> DataFrame:
    """The returned rows of successful keys."""
    return result.where(F.col("lookup_ok")).select(*schema.fieldNames())


def failed_keys(result: DataFrame) -> DataFrame:
    """Keys whose lookup failed every attempt: ``lookup_key, lookup_attempts, lookup_error``."""
    return result.where(~F.col("lookup_ok")).select("lookup_key", "lookup_attempts", "lookup_error")


def lookup_box_scores(
    games: DataFrame, fetch: Fetch, schema: T.StructType, carry: tuple[str, ...] = (), **options
) -> DataFrame:
    """Box-score rows for every distinct game id of a game log.

    Game ids are requested once each (the log has a row per team); ``carry``
    names further game-log columns handed to ``fetch`` with the id. Drop rows
    repeated in every column after landing the result.
    """
    keys = games.select("GAME_ID", "day", *carry).where(F.col("GAME_ID").isNotNull()).dropDuplicates(["GAME_ID"])
    return lookup_by_key(keys, "GAME_ID", fetch, schema, **options)


def lookup_player_profiles(
    roster: DataFrame, fetch: Fetch, schema: T.StructType, carry: tuple[str, ...] = (), **options
) -> DataFrame:
    """One profile row per active roster id (the first row of each response)."""
    keys = roster.select("id", "full_name", *carry).where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return lookup_by_key(keys, "id", fetch, schema, first_row=True, **options)


def read_game_log(
    spark, fetch: Fetch, seasons: list[str], schema: T.StructType, league: str = "00", **options
) -> DataFrame:
    """Every team-game row of the given seasons and league, one lookup per season.

    ``fetch`` receives ``{"season": ..., "league": ...}`` and returns the
    season's game-log rows; seasons are fetched in parallel, one task each.
    """
    keys = spark.createDataFrame([(s, league) for s in seasons], "season string, league string")
    return lookup_by_key(keys, "season", fetch, schema, partitions=max(1, len(seasons)), **options)
