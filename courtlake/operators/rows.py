"""Generic row operators: exact de-duplication and latest row per key.

Both are written as aggregations rather than windows. An aggregation combines
rows inside each map task before the shuffle, so a key that holds a third of
all rows still reaches the reducer as one partial row per task instead of one
oversized sorted partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

# Repeated keys are sent to every executor as 8-byte hashes, as long as there are no more than this.
MAX_REPEATED_KEYS = 3_000_000


def distinct_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows identical in every column outside ``ignore`` count once.

    Ignored columns are dropped.
    """
    return df.drop(*ignore).distinct()


def settle_repeats(df: DataFrame, keys: Sequence[str], settle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``settle(df)`` for a ``settle`` that only ever merges rows equal in ``keys``, shuffling few rows.

    Only rows whose keys occur more than once go through ``settle``; all others stay in the task that read them.
    The keys are counted by hash first. Two keys that share a hash only send a few more rows through ``settle``. ``df`` is read
    three times, so it should be a stored table.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    repeated = checkpointed(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("_hash"))
    if repeated.count() > MAX_REPEATED_KEYS:
        return settle(df)
    alone = hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash")
    return alone.unionByName(settle(hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")))


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str] | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value(s).

    Several order columns compare left to right. Ties are broken by the
    remaining columns, so the result does not depend on partitioning. Column
    types must be orderable (no maps).
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in orders]
    packed = F.max(F.struct(*[F.col(c) for c in orders], *[F.col(c) for c in rest])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, "_latest.*").select(*df.columns)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Union frames by column name; a column missing from one frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
