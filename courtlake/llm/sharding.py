"""Shards of nearly equal size, cut from one global order of the documents.

Documents are ordered by the checksum of their text and a hash of their id, so
equal texts lie side by side and no key is too hot to be cut. A size-weighted
sample of these keys gives splitters that divide the order into ranges of about
equal weight; ranges that turn out overfull are divided again by a sample of
their own. With the exact weight of every range known, each row's place in the
global order follows from its place within its range, and a shard is an equal
stretch of the summed sizes.

Only the sample, the splitters and one total per range pass through Spark's
driver; their number follows the number of ranges. Everything else is
DataFrame operations over narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

ROW_OVERHEAD = 16  # bytes a row weighs besides its text
ROWS_PER_RANGE = 500_000
RANGES_PER_SHARD = 16
PICKS_PER_RANGE = 24
OVERFULL = 2.0
SPLIT_ROUNDS = 8


def _array(values: list[int]) -> Column:
    """The numbers as one constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = _array(splitters)
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at)
    )


def _splitters(rows: DataFrame, weight: Column, every: int, salt: int) -> list[int]:
    """Keys at each ``every``-th pick of a sample in which a row has ``weight`` picks on average."""
    luck = F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(1 << 20)) / (1 << 20)
    picked = rows.select("key", F.floor(weight + luck).alias("picks")).where("picks > 0").orderBy("key").collect()
    found, seen = [], 0
    for key, picks in picked:
        if seen // every != (seen + picks) // every:
            found.append(key)
        seen += picks
    return found


def _ranges(rows: DataFrame, total: int, count: int) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """Splitters, and the summed size and number of rows of each range between them."""
    goal = max(1.0, total / count)
    splitters = sorted(set(_splitters(rows, F.col("size") * (PICKS_PER_RANGE / goal), PICKS_PER_RANGE, 0)))
    for salt in range(1, SPLIT_ROUNDS + 1):
        placed = rows.withColumn("range", _range_of(F.col("key"), splitters))
        loads = placed.groupBy("range").agg(F.sum("size"), F.count("*"), F.min("key") < F.max("key")).collect()
        overfull = [number for number, size, _, divisible in loads if divisible and size > OVERFULL * goal]
        if not overfull or salt == SPLIT_ROUNDS:
            break
        within = placed.where(F.array_contains(_array(overfull), F.col("range").cast("long")))
        more = _splitters(within, F.col("size") * (2 * PICKS_PER_RANGE / goal), PICKS_PER_RANGE, salt)
        splitters = sorted({*splitters, *more})
    return splitters, {number: (size, n) for number, size, n, _ in loads}


def place(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus 16 (NULL weighs as an empty text).
    Summed sizes of two shards differ by about the largest document at most.
    Slots count from 0 within a shard, without gaps, in the global order.
    Repeated rows are placed one by one; an empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    tie = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1))
    rows = checkpointed(rows.withColumn("key", F.col("text_crc32") * F.lit(1 << 31) + tie))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    splitters, loads = _ranges(rows, total, max(RANGES_PER_SHARD * shards, count // ROWS_PER_RANGE))

    sizes_before, rows_before = [0], [0]
    for number in range(len(splitters) + 1):
        size, n = loads.get(number, (0, 0))
        sizes_before.append(sizes_before[-1] + size)
        rows_before.append(rows_before[-1] + n)
    within = Window.partitionBy("range").orderBy("key", "doc_id")
    start = F.get(_array(sizes_before), F.col("range")) + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    # A document belongs to the shard in whose stretch its middle lies.
    shard = F.expr(f"least({shards - 1}, ((2 * start + size) * {shards}) div {max(1, 2 * total)})").cast("int")
    placed = checkpointed(
        rows.withColumn("range", _range_of(F.col("key"), splitters))
        .withColumns({"start": start, "place": F.get(_array(rows_before), F.col("range")) + F.row_number().over(within) - 1})
        .select("doc_id", "size", "text_crc32", shard.alias("shard"), "place")
    )
    firsts = dict(placed.groupBy("shard").agg(F.min("place")).collect())
    first = F.get(_array([firsts.get(number, 0) for number in range(shards)]), F.col("shard"))
    return placed.withColumn("slot", F.col("place") - first).drop("place")
