"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
near duplicates. To find such pairs without comparing all, each fingerprint is
stored in two tables, one per half. Of two fingerprints at distance two or less,
either the upper halves differ in one bit at most or the lower halves are equal,
so looking up the 33 values around the upper half and the lower half itself
finds every pair; the full distance then decides.

Equal fingerprints count once in this search, however many documents share
them. A half that very many different fingerprints share would still give
many pairs; fingerprints that meet there are linked another way, exact as well:
two of them are within two bits if and only if some value lies within one
bit of both, and no value has more than 65 fingerprints around it.

Texts are lower-cased in A-Z only and split at ASCII white space. A text shorter
than a shingle is one shingle; a text without words, or NULL, has fingerprint 0 and
is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.components import connected_components
from courtlake.sources.workspace import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWD = 24  # different fingerprints that may meet at one half before they are linked the other way
CHUNK = 1 << 15
LOWER_HALF = (1 << 32) - 1


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in more than half of the shingles' XXH64 values."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)], "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view("u1").reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text column, as a signed long."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.array([fingerprint_of(x, shingle_words) for x in batch], "u8").view("i8"))

    return F.pandas_udf(run, "long")(text)


def _flips(value: Column, bits: int) -> Column:
    """The value itself and all values that differ from it in one of the lowest ``bits`` bits."""
    masks = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(bits)))
    return F.transform(masks, lambda mask: value.bitwiseXOR(mask))


def near_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between the ``node`` values of different fingerprints ``fp`` at most two bits apart.

    All links are found where few fingerprints meet; where many do, as many links
    as their connection needs.
    """
    upper, lower = F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(LOWER_HALF))
    entry = lambda half, value: F.struct(F.lit(half).alias("half"), value.alias("value"))
    table = prints.withColumn("at", F.explode(F.array(entry(0, upper), entry(1, lower)))).select("at.*", "fp", "node")
    around = F.concat(F.transform(_flips(upper, 32), lambda value: entry(0, value)), F.array(entry(1, lower)))
    lookups = prints.withColumn("at", F.explode(around)).select("at.*", F.col("fp").alias("other"), F.col("node").alias("from"))
    crowded = checkpointed(table.groupBy("half", "value").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).drop("n"))

    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS
    roomy = table.join(crowded, ["half", "value"], "left_anti")
    here = (roomy["half"] == lookups["half"]) & (roomy["value"] == lookups["value"])
    found = roomy.join(lookups, here & close & (F.col("fp") != F.col("other"))).select(F.col("node").alias("a"), F.col("from").alias("b"))

    meeting = lookups.join(crowded, ["half", "value"], "left_semi").select(F.col("other").alias("fp"), F.col("from").alias("node")).distinct()
    centres = meeting.withColumn("centre", F.explode(_flips(F.col("fp"), 64))).groupBy("centre")
    around_centre = centres.agg(F.min("node").alias("a"), F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    return found.unionByName(around_centre.select("a", F.explode("nodes").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id`` per document; the component is the smallest id linked to it, directly or not.

    Rows that repeat an id are linked through it. An empty table gives no rows.
    """
    prints = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fp")))
    different = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    linked = connected_components(near_pairs(different))
    groups = checkpointed(
        different.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options: str) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with all columns of ``docs``."""
    first = near_duplicates(docs, doc_id, **options).where("doc_id = component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(first, doc_id, "left_semi")
