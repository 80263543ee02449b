"""Benchmark passages in documents against a plain search for every window; all texts are made up for the tests."""

import random
import re

import pytest

from courtlake.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, items string", "item_id long, text string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def expected(docs, items, window):
    windows = {}
    for item_id, text in items:
        own = words(text)
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).add("" if item_id is None else str(item_id))
    suffixes = {tuple(own[at:]) for _, text in items for own in [words(text)] for at in range(len(own))}
    out = {}
    for doc_id, text, _ in docs:
        own, hit, found, longest = words(text), set(), set(), 0
        for at in range(len(own)):
            for size in {len(w) for w in windows}:
                if tuple(own[at : at + size]) in windows and at + size <= len(own):
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(own[at : at + size])]
            for suffix in suffixes:
                same = next((i for i, (a, b) in enumerate(zip(suffix, own[at:])) if a != b), min(len(suffix), len(own) - at))
                longest = max(longest, same)
        out[doc_id] = len(own), len(hit), longest if hit else 0, sorted(found)
    return out


@pytest.mark.parametrize("seed", range(4))
def test_same_as_a_plain_search(spark, monkeypatch, seed):
    dice = random.Random(seed)
    if seed % 2:
        monkeypatch.setattr(contamination, "BLOCK_BYTES", 60)
        monkeypatch.setattr(contamination, "SHARD_WORDS", 40)
    vocabulary = [f"W{i}É" if i % 3 else f"w{i}" for i in range([2, 3, 8, 20][seed])]
    text = lambda most, more=(): dice.choice([" ", "-- ", "\n"]).join(dice.choice([*vocabulary, *more]) for _ in range(dice.randrange(most)))
    items = [(i, text(12)) for i in range(8)] + [(3, "w0 w1 w2"), (None, "w0 w0 w0 w0"), (9, None), (10, "?!")]
    docs = [(i, text(40, ["other"]), "x") for i in range(40)] + [(50, None, None), (51, "", None), (52, "w0 " * 500, None)]
    found = contamination.overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window=4)
    want = expected(docs, items, 4)
    for row in found.collect():
        if seed % 2 == 0:  # with several blocks, items of one shard alone may end a match earlier
            assert row.longest == want[row.doc_id][2]
        assert (row.n_words, row.n_hit, row["items"]) == (want[row.doc_id][0], want[row.doc_id][1], want[row.doc_id][3])
        assert sum(passage.stop - passage.start for passage in row.passages) >= row.n_hit


def test_affected_documents_go(spark):
    docs = spark.createDataFrame([(1, "so one two three it is", "a"), (2, "one two four", None), (3, None, None)], DOCS)
    items = spark.createDataFrame([(1, "One, two; three!")], ITEMS)
    kept = contamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == [2, 3]
    assert contamination.drop_contaminated(docs, items.where("false")).count() == 3
    assert contamination.overlaps(docs.where("false"), items).count() == 0
