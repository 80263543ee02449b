"""Rows that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id, written as text, falls into ``fold``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def _sampled(doc_id: str, limit: Column) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1 << 30)) < limit


def _limit(count: int, most: int) -> int:
    """How many of 2^30 hash values to take, so that about ``most`` of ``count`` rows stay."""
    return 1 << 30 if count <= most else int(most / count * (1 << 30))


def bounded_sample(rows: DataFrame, doc_id: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of their id, the same ones in every run."""
    count = rows.count()
    return rows if count <= most else rows.where(_sampled(doc_id, F.lit(_limit(count, most))))


def sample_per_group(rows: DataFrame, doc_id: str, group: str, counts: dict[str, int], most: int) -> DataFrame:
    """Likewise about ``most`` rows of every group, of whose rows there are ``counts``, in a single pass."""
    if not counts:
        return rows
    limits = F.create_map(*(F.lit(part) for name, count in sorted(counts.items()) for part in (name, _limit(count, most))))
    return rows.where(_sampled(doc_id, limits[F.col(group)]))
