"""Grouped metrics, top-k, "Other" buckets, histograms and option lists.

All of them group with Spark's two-phase hash aggregation (a partial
aggregate in every map task, then a final one after the shuffle), so a hot
group costs one partial row per task. Top-k is an ``orderBy(...).limit(k)``,
which Spark runs as a per-task top-k followed by a single merge of k rows per
task; top-k per group is a ``row_number`` window that Spark pre-limits in the
map tasks (``WindowGroupLimit``). Ties are always broken by the group key
ascending, so results do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation requested from HyperLogLog++ for approximate
# distinct counts. At 1% the 5% error budget is five standard deviations.
APPROX_RSD = 0.01

# Widths of date histogram buckets.
INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAY",
    "month": "INTERVAL 1 MONTH",
    "quarter": "INTERVAL 3 MONTH",
    "year": "INTERVAL 1 YEAR",
}


def distinct_count(column: str, approx: bool = False) -> Column:
    """Exact distinct count, or a HyperLogLog++ estimate when ``approx``."""
    if approx:
        return F.approx_count_distinct(column, rsd=APPROX_RSD)
    return F.count_distinct(F.col(column))


def metric_by(df: DataFrame, key: str, metric: Column, name: str) -> DataFrame:
    """``metric`` per non-NULL ``key`` (NULL keys form no group)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(metric.alias(name))


def top_k(df: DataFrame, key: str | Sequence[str], metric: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the greatest ``metric`` (NULLs last), ties by key ascending."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.desc_nulls_last(metric), *[F.asc(c) for c in keys]).limit(k)


def top_k_per_group(df: DataFrame, group: str, key: str, metric: str, k: int = 5) -> DataFrame:
    """Top ``k`` keys by ``metric`` within every group, ties by key ascending."""
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(metric), F.asc(key))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def top_with_other(
    df: DataFrame, key: str, counted: str, k: int = 5, approx: bool = False, name: str = "count"
) -> DataFrame:
    """Top ``k`` groups by distinct ``counted`` plus one "Other" row.

    The Other row has a NULL key, ``is_other`` true, and the distinct count
    recomputed over the rows of all remaining non-NULL groups (not a sum of
    their counts, which would count a value shared by two groups twice). It
    is present only when such rows exist. Output: ``key, is_other, name``.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(counted).isNotNull()).select(key, counted)
    counts = rows.groupBy(key).agg(distinct_count(counted, approx).alias(name))
    top = top_k(counts, key, name, k)
    # ``top`` holds at most k rows, so broadcasting it is bounded.
    rest = rows.join(F.broadcast(top.select(key)), key, "left_anti")
    other = (
        rest.agg(distinct_count(counted, approx).alias(name), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 0)
        .select(F.lit(None).cast(df.schema[key].dataType).alias(key), F.lit(True).alias("is_other"), name)
    )
    return top.select(key, F.lit(False).alias("is_other"), name).unionByName(other)


def share(df: DataFrame, value: str, name: str = "pct") -> DataFrame:
    """Each row's percentage of the column total (for a handful of aggregated rows)."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(name, F.try_divide(F.col(value) * F.lit(100.0), total))


def date_histogram(
    df: DataFrame,
    ts: Column,
    metric: Column,
    name: str,
    interval: str = "month",
    key: str | None = None,
    span: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """``metric`` per calendar bucket (and ``key``), every bucket of the span listed.

    ``interval`` is one of ``INTERVALS``; a bucket is named by its first day.
    Without ``span`` the buckets run from the earliest to the latest one that
    holds a row of any key; with it, from the bucket of its first day to that
    of its last, and other rows are left out. A bucket without rows gets NULL.
    With a ``key``, ``df`` should already be limited to the few keys that are charted.
    """
    keys = [key] if key else []

    def bucket(day: Column) -> Column:
        return day.cast("date") if interval == "day" else F.trunc(day, interval)

    counted = df.withColumn("bucket", bucket(ts)).groupBy(*keys, "bucket").agg(metric.alias(name))
    if span is None:
        # The span is read from the aggregated rows (keys x buckets), a small set.
        whole = Window.partitionBy()
        ranges = (
            counted.select(*keys, F.min("bucket").over(whole).alias("lo"), F.max("bucket").over(whole).alias("hi"))
            .groupBy(*keys)
            .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        )
    else:
        lo, hi = (bucket(F.lit(day)) for day in span)
        charted = counted.select(*keys).distinct() if keys else df.sparkSession.range(1)
        ranges = charted.select(*keys, lo.alias("lo"), hi.alias("hi"))
    grid = ranges.select(*keys, F.explode(F.sequence("lo", "hi", F.expr(INTERVALS[interval]))).alias("bucket"))
    return grid.join(counted, [*keys, "bucket"], "left").select(*keys, "bucket", name)


def month_grid_average(df: DataFrame, key: str, ts: Column, value: str, name: str) -> DataFrame:
    """Mean ``value`` per key and calendar ``month``, every month of the span listed."""
    return date_histogram(df, ts, F.avg(value), name, key=key).withColumnRenamed("bucket", "month")


def facet(df: DataFrame, column: str, prefix: str | None = None, name: str = "rows") -> DataFrame:
    """Option list of a control: distinct non-NULL values with their row counts.

    ``prefix`` narrows the list to values starting with it, compared in
    Unicode lower case, as the control's search box does.
    """
    rows = df.where(F.col(column).isNotNull())
    if prefix is not None:
        rows = rows.where(F.lower(F.col(column)).startswith(F.lower(F.lit(prefix))))
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def bounds(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    """Least and greatest non-NULL value, one row; both NULL on no values."""
    return df.agg(F.min(column).alias(lo), F.max(column).alias(hi))


def cascade(df: DataFrame, lists: Sequence[tuple[int, Column, Column]], name: str = "rows") -> DataFrame:
    """Several option lists in one scan.

    ``lists`` holds ``(control number, value as text, guard)``: each row
    emits one ``(control, value)`` pair per list whose guard it passes and
    whose value is not NULL, and the pairs are counted. Pairs are counted in
    the map task that emits them, so only ``(control, value)`` partial counts
    are shuffled.
    """
    pairs = F.array(
        *[
            F.when(guard & value.isNotNull(), F.struct(F.lit(n).alias("control"), value.alias("value")))
            for n, value, guard in lists
        ]
    )
    exploded = df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p")).select("p.*")
    return exploded.groupBy("control", "value").agg(F.count(F.lit(1)).alias(name))


def exists_counts(df: DataFrame, controls: Sequence[tuple[int, str]]) -> DataFrame:
    """``control, field, exists_rows, missing_rows`` for every ``(control number, field)``, in one scan.

    These are the rows that a control's "exists" switch keeps, and those that it keeps in exclude mode.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_all"), *(F.count(c).alias(c) for _, c in controls))
    lines = [
        F.struct(F.lit(n).alias("control"), F.lit(c).alias("field"), F.col(c).alias("exists_rows"), (F.col("_all") - F.col(c)).alias("missing_rows"))
        for n, c in controls
    ]
    return counts.select(F.explode(F.array(*lines)).alias("line")).select("line.*")
