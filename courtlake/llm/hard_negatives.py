"""Hard negatives for contrastive training, by spanning-tree bounds.

An anchor's positives are the rows of its own label that score highest with it.
Its hard negatives are rows of other labels that score nearly as high as a positive,
but not so high that they may well be positives with a wrong label.

Anchors that lie close together score alike. A spanning tree of shortest edges links
them: for a candidate ``c``, the score of an anchor differs from that of its parent by at most
the length of the edge times the norm of ``c``. These bounds say which candidates
can fall into the range of scores that is looked for; only those are scored
again. The root hangs from the zero vector, with which everything scores 0.
The closer the anchors, the more the bounds save; on vectors
without any structure nearly all candidates are scored.

Every block of anchors meets every block of rows once, in a task of its own with bounded
memory, and the best per block are merged. Scores are whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

ANCHOR_BLOCK = 2048
ROW_BLOCK = 8192
ROUNDING = 1e-6  # far above the error of norms and distances, far below the step between scores
EXACT_IN_DOUBLE = 2.0**53

TREE = "id long, label long, vector array<long>, block long, place int, parent int, edge double"
TREE_COLUMNS = [part.split()[0] for part in TREE.split(", ")]


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order in which to visit the vectors, and each one's parent (-1 for the root), by Prim's algorithm.

    Parents come before their children, and the smallest branches first, so that few nodes are open at a time.
    """
    n = len(vectors)
    squares = (vectors * vectors).sum(axis=1)
    near, link, parent, inside = np.full(n, np.inf), np.zeros(n, "i8"), np.full(n, -1), np.zeros(n, bool)
    at, met = 0, [0]
    for _ in range(n - 1):
        inside[at] = True
        away = squares + squares[at] - 2 * (vectors @ vectors[at])
        closer = away < near
        near[closer], link[closer] = away[closer], at
        near[inside] = np.inf
        at = int(near.argmin())
        parent[at] = link[at]
        met.append(at)
    sizes, children = np.ones(n, "i8"), [[] for _ in range(n)]
    for node in reversed(met[1:]):
        sizes[parent[node]] += sizes[node]
        children[parent[node]].append(node)
    order, waiting = [], [0]
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(children[order[-1]], key=lambda node: -sizes[node])
    return np.array(order), parent


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), "i8")
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _width(*columns: pd.Series) -> int:
    return max(1, *(int(column.map(len).max()) for column in columns))


def _tree_of_block(anchors: pd.DataFrame) -> pd.DataFrame:
    vectors = _matrix(anchors["vector"], _width(anchors["vector"])).astype("f8")
    order, parent = spanning_tree(vectors)
    place = np.empty(len(order), "i8")
    place[order] = np.arange(len(order))
    start = np.where((parent >= 0)[:, None], vectors[parent], 0.0)
    edge = np.linalg.norm(vectors - start, axis=1)
    return anchors.assign(place=place, parent=np.where(parent >= 0, place[parent], -1), edge=edge)


#: For anchor number i and the least and greatest possible scores of all candidates: the places to score.
Choice = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def walk(anchors: pd.DataFrame, rows: pd.DataFrame, choose: Choice) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Visit the anchors of a block from the root on; yields each one's number, the places scored and their scores."""
    width = _width(anchors["vector"], rows["vector"])
    points, vectors = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    reach = float(np.abs(points).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    if reach < EXACT_IN_DOUBLE:
        points, vectors = points.astype("f8"), vectors.astype("f8")
    norms = np.linalg.norm(vectors.astype("f8"), axis=1)
    parents, edges = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
    children = np.bincount(parents + 1, minlength=len(anchors) + 1)
    # Scores as known so far, and how far off they may be, of every node that still has children to come.
    known = {-1: (np.zeros(len(vectors)), np.zeros(len(vectors)))}
    for number, (parent, edge) in enumerate(zip(parents.tolist(), edges.tolist())):
        scores, slack = known[parent]
        children[parent + 1] -= 1
        if not children[parent + 1]:
            del known[parent]
        scores, slack = scores.copy(), slack + (edge * norms * (1 + ROUNDING) + ROUNDING)
        near = choose(number, scores - slack, scores + slack)
        exact = (vectors if len(near) == len(vectors) else vectors[near]) @ points[number]
        scores[near], slack[near] = exact, 0.0
        if children[number + 1]:
            known[number] = scores, slack
        yield number, near, exact.astype("i8")


def _kth(values: np.ndarray, k: int, otherwise: float) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else otherwise


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def positives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of the same label for every anchor, itself left out."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()

    def choose(number: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        alike = (labels == own_labels[number]) & (ids != own_ids[number])
        return np.flatnonzero(alike & (most >= _kth(least[alike], k, -np.inf)))

    found = []
    for number, near, scores in walk(anchors, rows, choose):
        best = _first(ids[near], scores, k)
        found.append((np.full(len(best), own_ids[number]), ids[near][best], scores[best]))
    return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))


def negatives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: tuple[int, int]) -> pd.DataFrame:
    """For every anchor and positive, the k best rows of other labels within ``percent`` of the positive's score."""
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own_labels = anchors["label"].to_numpy()
    # Whole numbers between the two shares of the positive's score; none if that is negative.
    windows = [[(-(-percent[0] * int(score) // 100), percent[1] * int(score) // 100) for score in several] for several in anchors["positive_score"]]

    def choose(number: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        other, wanted = labels != own_labels[number], np.zeros(len(ids), bool)
        for low, high in windows[number]:
            certain = other & (least >= low) & (most <= high)
            wanted |= (most >= max(low, _kth(least[certain], k, low))) & (least <= high)
        return np.flatnonzero(wanted & other)

    found = [[np.empty(0, "i8")] * 5]
    for number, near, scores in walk(anchors, rows, choose):
        anchor = anchors.iloc[number]
        for positive_id, positive_score, (low, high) in zip(anchor["positive_id"], anchor["positive_score"], windows[number]):
            inside = near[(scores >= low) & (scores <= high)]
            of_these = scores[(scores >= low) & (scores <= high)]
            best = _first(ids[inside], of_these, k)
            same = [np.full(len(best), value) for value in (anchor["id"], positive_id, positive_score)]
            found.append([*same, ids[inside][best], of_these[best]])
    names = "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every block of anchors with every block of rows."""
    everywhere = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>"))
    left = anchors.withColumn("other", everywhere(blocks[1]))
    right = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks[1])).alias("other"), everywhere(blocks[0]).alias("block"))
    names = [part.split()[0] for part in schema.split(", ")]

    def run(some_anchors: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        if some_anchors.empty or some_rows.empty:
            return pd.DataFrame({name: [] for name in names}, dtype="i8")
        return search(some_anchors.sort_values("place", ignore_index=True), some_rows)

    return left.groupBy("block", "other").cogroup(right.groupBy("block", "other")).applyInPandas(run, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``id``, ``label`` and ``vector`` (whole numbers); other columns are left out, and so
    are rows in which one of the three is NULL. Of rows that share an id the least by label and vector counts.
    Equal scores rank by smaller id. Where fewer positives or negatives exist, all of them are returned; an anchor without
    any has no row, and empty tables give an empty result. Vectors of unequal length are compared as if zeros followed
    the shorter one.
    """
    def usable(table: DataFrame) -> DataFrame:
        whole = table.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna()
        return checkpointed(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))

    anchors, rows = usable(anchors), usable(rows)
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK)), max(1, -(-rows.count() // ROW_BLOCK))
    dealt = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks[0])))
    tree = checkpointed(dealt.groupBy("block").applyInPandas(_tree_of_block, TREE))

    near = _meet(tree, rows, blocks, lambda a, r: positives_in_block(a, r, positives), "anchor_id long, positive_id long, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    # Anchors without positives stay in the tree: others hang from them.
    tree = tree.join(near, tree["id"] == near["anchor_id"], "left")
    none = F.array().cast("array<bigint>")
    lists = [F.coalesce(f"found.{name}", none).alias(name) for name in ("positive_id", "positive_score")]
    tree = checkpointed(tree.select(*TREE_COLUMNS, *lists))

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _meet(tree, rows, blocks, lambda a, r: negatives_in_block(a, r, negatives, percent), schema)
    found = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
