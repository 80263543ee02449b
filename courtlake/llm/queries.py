"""The corpus operators applied to the tables of one folder.

Each function takes a session and a folder with ``documents.parquet`` (and,
where named, ``labels.parquet`` or ``embeddings.parquet``) and covers every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import (
    byte_bpe,
    contamination,
    exact_dedup,
    hard_negatives,
    language,
    mixing,
    passages,
    quality,
    sharding,
    simhash,
    top_k,
    toxicity,
)
from courtlake.llm.training_rows import bounded_sample, held_out
from courtlake.sources.workspace import checkpointed

RANK_FILE = "byte_bpe_50k.tiktoken"
QUERY_STEP = 50


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_in(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the public vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with target shares by source takes."""
    return mixing.mix(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode_documents(docs, ranks_in(spark)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40 of nearly equal size, and its place there."""
    return sharding.place(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    return exact_dedup.text_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners, among all vectors, of every vector whose id is a multiple of 50."""
    vectors = _table(spark, folder, "embeddings").where(top_k.is_complete(F.col("embedding")))
    vectors = vectors.select(F.col("vec_id").alias("id"), top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return top_k.top_k(vectors.where(F.col("id") % QUERY_STEP == 0), vectors)


def hard_negatives_among(rows: DataFrame) -> DataFrame:
    """Hard negatives, among all complete and labelled rows of an embeddings table, of those whose id is a multiple of 50."""
    rows = rows.where(top_k.is_complete(F.col("embedding")))
    rows = rows.select(F.col("vec_id").alias("id"), "label", top_k.whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives.mine(rows.where(F.col("id") % QUERY_STEP == 0), rows)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and to which items."""
    found = contamination.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 35 words that occur elsewhere."""
    return passages.without_repeats(_table(spark, folder, "documents"), with_text=False)


def _labelled(spark: SparkSession, folder: str, docs: DataFrame, label: str, folds: int, fold: int, most: int) -> DataFrame:
    """Texts of about ``most`` labelled documents; only ids and labels are sent to the tasks that read the texts."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id"), folds, fold) & F.col(label).isNotNull())
    chosen = checkpointed(bounded_sample(labels.select("doc_id", label), "doc_id", most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.RuleEnsemble:
    """Rules learned from two thirds of the labelled documents."""
    return quality.fit(_labelled(spark, folder, docs, "quality", 3, 1, quality.MAX_TRAINING_ROWS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; ``held_out`` ones took no part in training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.score(docs, quality_model(spark, folder, docs)).select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` ones took no part in training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out(F.col("doc_id"), 3, 1)))
    return language.identify(docs, model).select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` ones took no part in training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(_labelled(spark, folder, docs, "toxic", 4, 2, toxicity.MAX_TRAINING_ROWS))
    return toxicity.segments(docs, model).select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")
