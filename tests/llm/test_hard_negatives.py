"""Hard negatives against scores of all pairs, on vectors made up for the tests."""

import random

import numpy as np
import pytest

from courtlake.llm import hard_negatives

SCHEMA = "id long, label int, vector array<long>, block string"


@pytest.mark.parametrize(("anchors", "rows", "shift"), [(2048, 8192, 0), (7, 40, 30)])
def test_same_as_scoring_all_pairs(spark, monkeypatch, anchors, rows, shift):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchors)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", rows)
    dice = random.Random(3)
    made = {}
    for i in range(160):
        label = dice.randrange(3)
        made[i] = label, [shift * label + dice.randrange(-4, 6) for _ in range(dice.choice([5, 5, 3]))]
    made[160] = made[10]
    extra = [(161, None, [1]), (162, 1, None), (None, 1, [1])]
    table = spark.createDataFrame([(i, *row, "x") for i, row in made.items()] + [(*row, "x") for row in extra] + [(3, *made[3], "x")], SCHEMA)
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = []
    for anchor in range(0, 161, 10):
        label, vector = made[anchor]
        scores = {i: score(vector, other) for i, (_, other) in made.items() if i != anchor}
        best = lambda ids, k: sorted(ids, key=lambda i: (-scores[i], i))[:k]
        for positive in best([i for i in scores if made[i][0] == label], 5):
            near = [i for i in scores if made[i][0] != label and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            want += [(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(best(near, 3), 1)]
    found = hard_negatives.mine(table.where("id % 10 = 0"), table)
    assert want and sorted(map(tuple, found.collect())) == sorted(want)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, none).count() == 0
    alone = spark.createDataFrame([(1, 1, [1], None)], SCHEMA)
    assert hard_negatives.mine(alone, alone).count() == 0


def test_the_tree_has_the_shortest_edges_and_bounds_spare_scores():
    dice = np.random.default_rng(1)
    centres = dice.integers(-300, 300, (6, 16))
    near = lambda count: centres[dice.integers(0, 6, count)] + dice.integers(-4, 5, (count, 16))
    points = near(60).astype("f8")
    order, parent = hard_negatives.spanning_tree(points)
    assert sorted(order) == list(range(60)) and all(list(order).index(p) < list(order).index(i) for i, p in enumerate(parent) if p >= 0)
    # Kruskal's algorithm gives a tree of the same length.
    away = np.linalg.norm(points[:, None] - points[None], axis=2)
    group, total = list(range(60)), 0.0
    for a, b in sorted(((a, b) for a in range(60) for b in range(a)), key=lambda pair: away[pair]):
        if group[a] != group[b]:
            total += away[a, b]
            group = [group[a] if g == group[b] else g for g in group]
    assert abs(sum(away[i, p] for i, p in enumerate(parent) if p >= 0) - total) < 1e-6

    import pandas as pd

    frame = pd.DataFrame({"id": range(60), "label": 0, "vector": list(points.astype("i8"))})
    tree = hard_negatives._tree_of_block(frame).sort_values("place", ignore_index=True)
    rows = pd.DataFrame({"vector": list(near(500))})
    best = lambda number, least, most: np.flatnonzero(most >= np.partition(least, 495)[495])
    scored = sum(len(places) for _, places, _ in hard_negatives.walk(tree, rows, best))
    assert scored < 0.5 * 60 * 500
