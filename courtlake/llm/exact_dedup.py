"""Exact de-duplication that moves only documents whose text may repeat.

Two passes over the fingerprints: the first counts them into a small Bloom
filter, whose cells tell "seen once" from "seen more often"; the second looks
every fingerprint up in it. A text that shares all its cells with no other is
unique and passes straight through. Only the rest is shuffled and grouped by
the full SHA-256 digest, so the filter never decides that two texts are equal.

The filter is broadcast and therefore bounded by ``filter_bytes`` (about one
byte serves one document). With more documents than that it gets fuller and
lets more rows through to the exact grouping; the result stays the same.

Texts count as equal when they are identical after each run of ASCII white
space has become one blank; NULL counts as an empty text. Of equal texts the
row with the smallest id stays; rows that share that id stay together, and a
NULL id is greater than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

FILTER_BYTES = 128 << 20
CELLS = 15  # counters in a block, four bits each
PAGE = 256  # blocks in a row of the broadcast filter
DOCS_PER_BLOCK = 2

# White space other than a single blank.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


class RepeatFilter:
    """Counting Bloom filter over digests: which of them may occur more than once."""

    def __init__(self, digests: DataFrame, digest: str, filter_bytes: int = FILTER_BYTES):
        rows = digests.count()
        self.pages = max(1, min(rows // DOCS_PER_BLOCK, filter_bytes // 2) // PAGE + 1)
        first, second, page, slot = self._cells(F.col(digest))
        counted = digests.groupBy(page.alias("page"), slot.alias("slot")).agg(
            F.try_sum(self._one(first) + self._one(second)).alias("cells"),
            F.count("*").alias("rows"),
        )
        # A counter holds 15 at most; a block with more rows may have lost count, so all its cells count as repeated.
        repeated = sum(
            (F.when(F.shiftright("cells", 4 * cell).bitwiseAND(F.lit(15)) > 1, 1 << cell).otherwise(0) for cell in range(CELLS)),
            F.lit(0),
        )
        blocks = counted.where("rows > 1").select(
            "page", "slot", F.when(F.col("rows") > 15, (1 << CELLS) - 1).otherwise(repeated).cast("short").alias("cells")
        )
        found = F.map_from_entries(F.collect_list(F.struct("slot", "cells")))
        self.filter = blocks.groupBy("page").agg(found.alias("found")).select(
            F.col("page").alias("__page"),
            F.transform(F.sequence(F.lit(0), F.lit(PAGE - 1)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("short"))).alias("__blocks"),
        )

    @staticmethod
    def _one(cell: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (cell * 4).cast("int"))

    def _cells(self, digest: Column) -> tuple[Column, Column, Column, Column]:
        """Two different cells, and the page and place of the block they lie in."""
        spread = F.xxhash64(digest)
        first = F.pmod(F.shiftright(spread, 40), F.lit(CELLS))
        second = F.pmod(first + 1 + F.pmod(F.shiftright(spread, 20), F.lit(CELLS - 1)), F.lit(CELLS))
        return first, second, F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(self.pages)), F.pmod(spread, F.lit(PAGE)).cast("int")

    def mark(self, rows: DataFrame, digest: str, name: str) -> DataFrame:
        """``rows`` with the boolean column ``name``: the digest may occur more than once."""
        first, second, page, slot = self._cells(F.col(digest))
        looked_up = rows.join(F.broadcast(self.filter), page == F.col("__page"), "left")
        cells = F.coalesce(F.get("__blocks", slot), F.lit(0)).cast("int")
        both = (F.getbit(cells, first.cast("int")) + F.getbit(cells, second.cast("int"))) == 2
        return looked_up.withColumn(name, both).drop("__page", "__blocks")


def _digests(docs: DataFrame, text: str) -> DataFrame:
    return docs.withColumn("__digest", F.unhex(F.sha2(normal_text(F.col(text)), 256)))


def _first_of_each(marked: DataFrame, doc_id: str) -> DataFrame:
    """Smallest id and number of rows for every digest that may repeat."""
    groups = marked.where("__repeats").groupBy("__digest")
    return checkpointed(groups.agg(F.min(doc_id).alias("keep_id"), F.count("*").alias("group_size")))


def text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays for this text and
    ``text_sha256`` the lower-case hex digest of the normalised text. An empty
    table gives an empty result.
    """
    prints = checkpointed(_digests(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text").drop("text"))
    marked = RepeatFilter(prints, "__digest", filter_bytes).mark(prints, "__digest", "__repeats")
    alone = marked.where("not __repeats").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "__digest"
    )
    grouped = marked.where("__repeats").join(_first_of_each(marked, "doc_id"), "__digest")
    return alone.unionByName(grouped.drop("__repeats")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("__digest")).alias("text_sha256"),
    )


def drop_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; whole rows move only where a text may repeat."""
    prints = checkpointed(_digests(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text").drop("text"))
    repeats = RepeatFilter(prints, "__digest", filter_bytes)
    first = _first_of_each(repeats.mark(prints, "__digest", "__repeats"), "doc_id")
    first = first.select(F.col("__digest").alias("__kept_digest"), F.col("keep_id").alias("__kept_id"))
    marked = repeats.mark(_digests(docs, text), "__digest", "__repeats")
    same = (F.col("__digest") == F.col("__kept_digest")) & F.col(doc_id).eqNullSafe(F.col("__kept_id"))
    staying = marked.where("__repeats").join(first, same, "left_semi")
    return marked.where("not __repeats").unionByName(staying).select(*docs.columns)
