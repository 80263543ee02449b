"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. A block keeps one list per dimension, sorted by
that component. For a query the lists are read from the favourable end, all
dimensions to the same depth, and every vector met there is scored in full.
What has not been met can score no more than the sum of the components at that
depth, so the search ends once this bound is below the k-th best score.
Depth doubles from step to step.

Each block of queries meets each block of vectors once, in a task of its own
with bounded memory; the best k per query and block are then merged. The lists
never leave their task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

QUERY_BLOCK = 16_384
VECTOR_BLOCK = 4096
FIRST_DEPTH = 16
EXACT_IN_DOUBLE = 2.0**53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_complete(vector: Column) -> Column:
    """Not NULL, and without NULL, NaN or infinite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), "int64")
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    # Products of doubles are quick, and exact as long as no sum can leave their whole numbers.
    reach = float(np.abs(out.astype("float64")).max(initial=0))
    return out.astype("float64") if reach * reach * width < EXACT_IN_DOUBLE / 4 else out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= kth)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of one block for each query, itself left out."""
    width = max(queries["vector"].map(len).max(), vectors["vector"].map(len).max(), 1)
    ids = vectors["id"].to_numpy()
    wanted, rows = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    if wanted.dtype != rows.dtype:
        wanted, rows = wanted.astype("int64"), rows.astype("int64")
    lists = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, lists, axis=0)
    found = []
    for query_id, query in zip(queries["id"], wanted):
        depth, seen = 0, np.zeros(len(ids), bool)
        best_ids, best_scores = np.empty(0, ids.dtype), np.empty(0, rows.dtype)
        up, used = query > 0, np.flatnonzero(query)
        while depth < len(ids):
            deeper = min(len(ids), max(FIRST_DEPTH, 2 * depth))
            met = np.zeros(len(ids), bool)
            met[lists[len(ids) - deeper : len(ids) - depth, up]] = True
            met[lists[depth:deeper, query < 0]] = True
            depth = deeper
            if depth == len(ids) or not len(used):
                met[:], depth = True, len(ids)
            new = np.flatnonzero(met & ~seen & (ids != query_id))
            seen |= met
            best_ids, best_scores = np.append(best_ids, ids[new]), np.append(best_scores, rows[new] @ query)
            kept = _best(best_ids, best_scores, k)
            best_ids, best_scores = best_ids[kept], best_scores[kept]
            ends = np.where(up[used], values[len(ids) - depth, used], values[depth - 1, used])
            if len(kept) == k and best_scores[-1] > ends @ query[used]:
                break
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best_scores.astype("int64")}))
    return pd.concat(found)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best partners of each query by integer inner product.

    Both tables have ``id`` and ``vector`` (whole numbers, none missing). A row
    is no partner of the query with its id. Equal scores rank by smaller id, and
    all partners are returned if there are fewer than k. Vectors of unequal
    length are compared as if zeros followed the shorter one.
    """
    queries, vectors = checkpointed(queries.select("id", "vector")), checkpointed(vectors.select("id", "vector"))
    query_blocks = -(-queries.count() // QUERY_BLOCK)
    vector_blocks = -(-vectors.count() // VECTOR_BLOCK)
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(max(1, blocks)))
    everywhere = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)).cast("array<bigint>"))
    left = queries.select("id", "vector", deal(query_blocks).alias("q"), everywhere(vector_blocks).alias("v"))
    right = vectors.select("id", "vector", deal(vector_blocks).alias("v"), everywhere(query_blocks).alias("q"))

    def run(some_queries: pd.DataFrame, some_vectors: pd.DataFrame) -> pd.DataFrame:
        if some_queries.empty or some_vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(some_queries, some_vectors, k)

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
