"""Mix sources to target shares by entropy balancing.

Every source gets a target in words. How often a document is taken follows
from the least biased choice that meets the target: of all ways to take each
document up to twice, the one closest to taking every document once on average.
That problem has a convex dual with one multiplier per source, and its solution
tilts the documents' rates exponentially in their size. Newton steps for all
sources at once find the multipliers; each step is one grouped sum over the
counts of documents by source and size, which are all the dual needs.

The rates then become whole copies. Documents are dealt into slices of about
a thousand rows, and within a slice each document is rounded so as to settle
what the ones before it, from the longest to the shortest, are owed. Slices
have a bounded size whatever the size of their source.

Words are maximal runs of characters other than ASCII white space; a NULL text
has none. Sums are exact decimals and ties are broken by id, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SLICE_ROWS = 1000
NEWTON_STEPS = 60
CLOSE_ENOUGH = 1e-4
EXACT = "decimal(38,6)"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source_no, target`` added to one row per source with its ``source`` and ``source_size``.

    Sources in code point order, NULL last, take the weights in turn and share
    ``share`` times all words by weight. No target exceeds twice its source:
    the excess goes to the other sources by weight. The result has the form
    ``min(2 * source_size, level * weight)``; sources are filled in the order in
    which a rising level reaches their limit.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    numbered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_COPIES)
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    levels = limited.withColumns(
        {
            "left": F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(filling), F.lit(0)),
            "sharing": F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(filling), F.lit(0)),
        }
    )
    # The level rises with each source that is filled before its turn comes, and would fall with any further one.
    level = F.max(F.col("left") / F.col("sharing")).over(everyone)
    target = F.least(F.col("limit").cast("double"), level * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), tilt * size))))


def solve_tilts(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """The tilt of each source, from documents counted by ``source_no`` and ``size``.

    From zero, Newton's steps approach the solution from one side without
    overshooting, because the sum is concave in the tilt above zero and convex
    below. Targets at the limit need no tilt: all copies are taken.
    """
    tilts = checkpointed(sources.select("source_no", "target", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("gap")))
    size = F.col("size").cast("double")
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("tilt"), size)
        taken, slope = F.col("n") * size * rate, F.col("n") * size * size * rate * (1 - rate / MOST_COPIES)
        sums = counts.join(tilts, "source_no").groupBy("source_no", "target", "tilt").agg(
            F.sum(taken.cast(EXACT)).cast("double").alias("taken"), F.sum(slope.cast(EXACT)).cast("double").alias("slope")
        )
        gap = F.col("target") - F.col("taken")
        step = F.when(F.col("slope") > 1e-3, gap / F.col("slope")).otherwise(0.0)
        tilts = checkpointed(
            sums.select("source_no", "target", (F.col("tilt") + step).alias("tilt"), F.when(step != 0, F.abs(gap) / F.greatest("target", F.lit(1.0))).alias("gap"))
        )
        if (tilts.agg(F.max("gap")).first()[0] or 0) < CLOSE_ENOUGH:
            break
    return tilts.select("source_no", "tilt")


def _round_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one slice; what rounding adds or takes away is settled by the next documents."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
        owed += size * rate
        n = min(MOST_COPIES, max(0, int(np.floor(owed / size + 0.5)))) if size else 1
        owed -= n * size
        copies.append(n)
    return rows.assign(copies=np.array(copies, "int32"), taken=rows["size"] * np.array(copies, "int64"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often each document is taken: ``doc_id, size, source_size, target, taken, rate, copies``.

    ``taken`` counts the document's words times its copies (0 to 2). Documents
    without words are taken once. Repeated rows are decided one by one; an
    empty table gives no rows.
    """
    rows = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    by_size = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    by_source = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("source_rows"))
    by_source = checkpointed(by_source)
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    sources = checkpointed(source_targets(by_source))
    counts = checkpointed(by_size.join(sources, same(by_size, sources)).select("source_no", "size", "n"))
    full = F.col("target") >= F.col("source_size") * MOST_COPIES * (1 - 1e-9)
    tilts = solve_tilts(counts, sources.where(~full))
    plan = checkpointed(sources.join(tilts, "source_no", "left").join(by_source.select(F.col("source").alias("s"), "source_rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    rated = rows.join(plan, same(rows, plan)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.when(F.col("tilt").isNull(), float(MOST_COPIES)).otherwise(_rate(F.col("tilt"), F.col("size"))).alias("rate"),
        "source_no",
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("source_rows") / SLICE_ROWS)).alias("slice"),
    )
    columns = "doc_id long, size long, source_size long, target double, taken long, rate double, copies int"
    names = [field.split()[0] for field in columns.split(", ")]

    def run(slice_rows: pd.DataFrame) -> pd.DataFrame:
        return _round_slice(slice_rows)[names]

    return rated.groupBy("source_no", "slice").applyInPandas(run, columns)


def take(docs: DataFrame, doc_id: str = "doc_id", **options: str) -> DataFrame:
    """``docs`` as mixed: rows as often as they are taken, with the columns of ``docs``.

    Ids must be unique for this.
    """
    copies = mix(docs, doc_id, **options).where("copies > 0").select(F.col("doc_id").alias("__id"), F.col("copies").alias("__copies"))
    chosen = docs.join(copies, docs[doc_id] == copies["__id"])
    return chosen.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies")))).select(*(docs[c] for c in docs.columns))
