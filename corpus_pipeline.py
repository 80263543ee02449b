"""From raw documents to token ids: the corpus operators as one pipeline.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept, and the folder with the labels, and returns a DataFrame. All but the
last keep the columns of ``documents``. :func:`run` writes every step's result as
Parquet in the shared work folder, so a later step that fails or loses
executors never repeats an earlier one.

Columns beyond those of ``documents`` stay as they are, whatever their names, up to the last step.
A NULL text counts as an empty one throughout, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import byte_bpe, exact_dedup, mixing, quality, queries, simhash
from courtlake.sources.workspace import new_lake


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept.

    Each row is judged by its own text, so repeated rows stay or go together; texts without words are judged like others.
    """
    return quality.keep_good(docs, queries.quality_model(spark, folder, docs))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id for every text, white space aside; one of all texts without words."""
    return exact_dedup.drop_repeats(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group whose SimHash fingerprints are linked.

    Texts without words have fingerprint zero and link like any other.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them (not at all, once or twice).

    Documents without a source form one of their own, the last.
    """
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers; none for texts without content.

    A document that the mix took twice has two rows.
    """
    encoded = byte_bpe.encode_documents(docs, queries.ranks_in(spark))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_lake(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage={number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
