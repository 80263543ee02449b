"""Lake tables in Parquet: day-partitioned writes, snapshots and compaction.

Day-partitioned tables live under ``<table>/day=<yyyy-MM-dd>/``. A write
replaces the days present in its input and leaves the others (dynamic
partition overwrite); rows are rebalanced by day first, which AQE splits
when one day is far larger than the rest.

Compaction rewrites each day (or a whole snapshot) as one file. It writes
the new files to a staging folder inside the table, then swaps one day
folder at a time by two renames: the old folder moves aside to
``_superseded-<run>/`` and the staged one takes its place. Names starting
with ``_`` are invisible to readers, so a reader sees either the old files
of a day or its new file, never both; what a run that stopped between the two
renames left undone is finished by the next reader or run. Superseded files are
kept, not deleted, for a retention job to purge.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.sources.fs import LakeFS

STAGING_PREFIX = "_staging"
SUPERSEDED_PREFIX = "_superseded"
# Marks a staging folder whose partitions must all reach the table.
COMMITTED = "_committed"


def write_table(df: DataFrame, path: str, by: str | None = "day", together: bool = False) -> None:
    """Write a lake table; with ``by``, replace only the partitions present in ``df``.

    ``together`` says that the rows of a partition already lie in few tasks, as they do when ``df`` comes from another
    partitioned table without a shuffle. They are then written where they are.
    """
    if by:
        (
            (df if together else df.hint("rebalance", by))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(by)
            .parquet(path)
        )
    else:
        df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, by: str | None = "day") -> DataFrame:
    """Read a lake table; the partition column comes back as a date.

    Folders named ``day=yyyy-MM-dd`` are read as dates directly; folders named
    ``day=YYYYMMDD`` (inferred as numbers) are read through that pattern.
    """
    finish_swaps(LakeFS(spark), path, by)
    df = spark.read.parquet(path)
    if by and by in df.columns:
        kind = df.schema[by].dataType.typeName()
        if kind in ("integer", "long"):
            df = df.withColumn(by, F.try_to_date(F.col(by).cast("string"), "yyyyMMdd"))
        elif kind != "date":
            df = df.withColumn(by, F.col(by).cast("date"))
    return df


def finish_swaps(fs: LakeFS, path: str, by: str | None = "day") -> None:
    """Finish what earlier runs had decided to put in place, but were stopped from doing."""
    _roll_snapshot_forward(fs, path)
    if by:
        _roll_forward(fs, path, by)


def _day_dirs(fs: LakeFS, path: str, by: str) -> list[tuple[str, str]]:
    return [(name, full) for name, full, is_dir in fs.list(path) if is_dir and name.startswith(f"{by}=")]


def _roll_forward(fs: LakeFS, path: str, by: str) -> None:
    """Finish day swaps that an earlier run left between its two renames."""
    for name, staging, is_dir in fs.list(path):
        if not (is_dir and name.startswith(STAGING_PREFIX)):
            continue
        run = name[len(STAGING_PREFIX) :]
        if fs.exists(f"{staging}/{COMMITTED}"):
            _apply_staged(fs, path, staging, by)
            continue
        for day, staged in _day_dirs(fs, staging, by):
            if not fs.exists(f"{path}/{day}") and fs.exists(f"{path}/{SUPERSEDED_PREFIX}{run}/{day}"):
                fs.rename(staged, f"{path}/{day}")


def _roll_snapshot_forward(fs: LakeFS, path: str) -> None:
    """Finish a table swap that an earlier run left between its two renames.

    Only a staged folder whose run had already moved the old table aside is whole.
    """
    if fs.exists(path):
        return
    parent, leaf = path.rstrip("/").rsplit("/", 1)
    for name, staged, is_dir in fs.list(parent):
        run = name.removeprefix(f"{STAGING_PREFIX}-{leaf}-")
        if is_dir and run != name and fs.exists(f"{parent}/{SUPERSEDED_PREFIX}-{leaf}-{run}"):
            fs.rename(staged, path)
            return


def _swap(fs: LakeFS, path: str, aside: str, staged: str) -> None:
    """Move ``path`` aside and put the staged folder in its place, unless a reader has just done so."""
    fs.rename(path, aside)
    if fs.exists(staged):
        fs.rename(staged, path)


def _apply_staged(fs: LakeFS, path: str, staging: str, by: str) -> None:
    """Put the partitions of a committed staging folder in place; those already there are skipped."""
    run = staging.rsplit("/", 1)[1][len(STAGING_PREFIX) :]
    for name, staged in _day_dirs(fs, staging, by):
        aside = f"{path}/{SUPERSEDED_PREFIX}{run}/{name}"
        if fs.exists(f"{path}/{name}") and not fs.exists(aside):
            fs.rename(f"{path}/{name}", aside)
        if fs.exists(staged):
            fs.rename(staged, f"{path}/{name}")


def replace_partitions(
    spark: SparkSession, df: DataFrame, path: str, values: list, by: str = "day", together: bool = False
) -> None:
    """Replace the partitions ``values`` of a table by the rows of ``df``, all of them or none.

    ``df`` may read the table itself; a partition for which it has no rows is left empty. The new partitions are written aside
    and then marked as committed. A run that stops before the mark leaves the table as it was, and one
    that stops later is finished by the next reader. Superseded partitions are kept aside. ``together`` is as
    for :func:`write_table`.
    """
    fs = LakeFS(spark)
    finish_swaps(fs, path, by)
    staging = fs.fresh_dir(path, STAGING_PREFIX)
    (df if together else df.hint("rebalance", by)).write.partitionBy(by).parquet(staging)
    for value in values:
        fs.mkdirs(f"{staging}/{by}={value}")
    fs.mkdirs(f"{staging}/{COMMITTED}")
    _apply_staged(fs, path, staging, by)
    fs.remove_own(staging)


def retire_partitions(spark: SparkSession, path: str, values: list[str], by: str = "day") -> None:
    """Move whole partitions aside (for days whose recomputed result is empty)."""
    fs = LakeFS(spark)
    run = fs.fresh_dir(path, SUPERSEDED_PREFIX).rsplit("/", 1)[1][len(SUPERSEDED_PREFIX) :]
    for value in values:
        src = f"{path}/{by}={value}"
        if fs.exists(src):
            fs.rename(src, f"{path}/{SUPERSEDED_PREFIX}{run}/{by}={value}")


def compact_partitions(spark: SparkSession, path: str, by: str = "day") -> list[str]:
    """Rewrite every partition holding more than one data file as one file.

    Partition folders without data files are skipped; partitions already
    holding one file are left as they are, so compacting twice changes
    nothing. Returns the partition folder names that were rewritten.
    """
    fs = LakeFS(spark)
    _roll_forward(fs, path, by)
    targets = [(name, full) for name, full in _day_dirs(fs, path, by) if len(fs.data_files(full)) > 1]
    if not targets:
        return []
    staging = fs.fresh_dir(path, STAGING_PREFIX)
    run = staging.rsplit("/", 1)[1][len(STAGING_PREFIX) :]

    def rewrite(target: tuple[str, str]) -> None:
        name, full = target
        spark.read.parquet(full).coalesce(1).write.parquet(f"{staging}/{name}")

    # One task streams the files of a day into the new one, so no row is shuffled or sorted, however large
    # the day. The days run side by side.
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        list(pool.map(rewrite, targets))
    for name, full in targets:
        _swap(fs, full, f"{path}/{SUPERSEDED_PREFIX}{run}/{name}", f"{staging}/{name}")
    fs.remove_own(staging)
    return [name for name, _ in targets]


def compact_snapshot(spark: SparkSession, path: str) -> bool:
    """Rewrite an unpartitioned table as one data file; no-op when empty or compact.

    The table folder itself is swapped: the old folder moves aside to a
    ``_superseded`` sibling and the staged folder takes its name.
    """
    fs = LakeFS(spark)
    parent, leaf = path.rstrip("/").rsplit("/", 1)
    _roll_snapshot_forward(fs, path)
    files = fs.data_files(path)
    if len(files) <= 1:
        return False
    staging = fs.fresh_dir(parent, f"{STAGING_PREFIX}-{leaf}")
    run = staging.rsplit("-", 1)[1]
    spark.read.parquet(*files).coalesce(1).write.parquet(staging)
    _swap(fs, path, f"{parent}/{SUPERSEDED_PREFIX}-{leaf}-{run}", staging)
    return True
