"""Corpus operators against brute force, on small tables made up for the tests."""

import base64
import itertools
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from courtlake.llm import byte_bpe, exact_dedup, language, mixing, passages, quality, sharding, simhash, top_k, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, range string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Repeated, near-equal, empty, missing and long texts."""
    dice = random.Random(5)
    base = [f"w{dice.randrange(400)}" for _ in range(300)]
    texts = [None, "", " \n", "one", "One  two", "one two", "One two", "é ü 😀 naïve", "x " * 3000]
    for _ in range(60):
        start = dice.randrange(200)
        words = base[start : start + dice.randrange(20, 100)]
        if dice.random() < 0.5:
            words[dice.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    texts += texts[-12:]
    return [(i, text, None, None if i % 7 == 0 else f"s{i % 3}", None, "r") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts(docs, rows, empty):
    groups = defaultdict(list)
    for row in rows:
        groups[SPACE.sub(" ", row[1] or "")].append(row[0])
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(row) for row in exact_dedup.text_groups(docs).collect()} == want
    kept = exact_dedup.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(min(ids) for ids in groups.values())
    assert exact_dedup.text_groups(empty).count() == 0


def test_shards_are_even_and_gapless(docs, rows, empty):
    placed = sharding.place(docs, shards=5).toPandas()
    assert sorted(placed["doc_id"]) == [row[0] for row in rows]
    sums = placed.groupby("shard")["size"].sum()
    assert sums.max() - sums.min() <= 2 * placed["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.place(empty).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    mixed = mixing.mix(docs).toPandas()
    assert len(mixed) == len(rows)
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    by_target = mixed.groupby("target").agg(size=("source_size", "first"), taken=("taken", "sum"))
    assert abs(by_target.index.to_numpy() - by_target["taken"]).max() < 0.05 * mixed["size"].sum()
    assert abs(by_target.index.to_numpy().sum() - 1.5 * mixed["size"].sum()) < 1e-6 * mixed["size"].sum()
    assert mixing.mix(docs).toPandas().sort_values("doc_id").reset_index(drop=True).equals(mixed.sort_values("doc_id").reset_index(drop=True))
    assert mixing.mix(empty).count() == 0


def test_encoding_equals_the_public_library(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: row for row in byte_bpe.encode_documents(docs, ranks).collect()}
    for doc_id, text, *_ in rows:
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == other.encode_ordinary(text or "")
        assert found[doc_id].decoded == (text or "")


def _linked(values, linked):
    label = list(range(len(values)))
    for _ in values:
        label = [min(label[j] for j in range(len(values)) if linked(values[i], values[j])) for i in range(len(values))]
    return label


def test_near_duplicates(docs, rows, empty, monkeypatch):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))

    prints = [bits(row[1]) for row in rows]
    want = _linked(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    for crowd in (simhash.CROWD, 0):  # 0: every link is found the second way
        monkeypatch.setattr(simhash, "CROWD", crowd)
        found = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
        assert [found[i].fp % (1 << 64) for i in range(len(rows))] == prints
        assert [found[i].component_id for i in range(len(rows))] == want
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    texts = {row[0]: (row[1] or "").encode().split() for row in rows}
    seen = Counter(tuple(w[i : i + 35]) for w in texts.values() for i in range(len(w) - 34))
    found = {row.doc_id: row for row in passages.without_repeats(docs).collect()}
    for doc_id, words in texts.items():
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept_text) == (len(words), len(gone), kept.decode())
    assert passages.without_repeats(empty).count() == 0


def test_top_k(spark):
    dice = random.Random(2)
    vectors = {i: [dice.randrange(-3, 4) for _ in range(6)] for i in range(200)}
    table = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    found = top_k.top_k(table.where("id % 20 = 0"), table)
    want = set()
    for i in range(0, 200, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[i], v)), j) for j, v in vectors.items() if j != i)
        want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)}
    assert {tuple(row) for row in found.collect()} == want
    odd = spark.createDataFrame([(None,), ([1.0, None],), ([float("nan")],), ([0.5],)], "v array<float>")
    assert odd.where(top_k.is_complete(F.col("v"))).count() == 1


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)  # the published example
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_models_learn_and_take_odd_texts(spark, docs, rows):
    dice = random.Random(1)
    word = lambda letters: "".join(dice.choice(letters) for _ in range(5))
    # Made-up languages and a made-up insult.
    made = [(i, " ".join([word("abcde" if i % 2 else "vwxyz") for _ in range(60)] + ["rotter"] * (i % 5 == 0)), "a" if i % 2 else "v", int(i % 5 == 0)) for i in range(200)]
    labelled = spark.createDataFrame(made, "doc_id long, text string, lang string, toxic int")
    toxic = toxicity.segments(labelled, toxicity.fit(labelled)).join(labelled.select("doc_id", "toxic"), "doc_id")
    assert toxic.where("predicted != toxic").count() <= 4
    model = language.fit(labelled)
    assert language.identify(labelled, model).join(labelled.select("doc_id", "lang"), "doc_id").where("lang_pred != lang").count() == 0
    mixed = spark.createDataFrame([(1, "Abacad, 12 vwxyvw " * 40), (2, None)], "doc_id long, text string")
    words = {row.doc_id: row for row in language.label_words(mixed, model).collect()}
    assert words[1].words == ["abacad", "vwxyvw"] * 40 and set(words[1].languages) <= {"a", "v"} and words[2].words == words[2].languages == []
    odd = {row.doc_id: row for row in language.identify(docs, model).collect()}
    assert len(odd) == len(rows) and odd[0].lang_pred == odd[1].lang_pred == "und"
    shouted = labelled.select("doc_id", F.when(F.col("toxic") == 1, F.upper("text")).otherwise(F.col("text")).alias("text"), (1 - F.col("toxic")).alias("quality"))
    rules = quality.fit(shouted)
    assert quality.score(shouted, rules).where("predicted != quality").count() == 0
    assert quality.score(docs, rules).where("score between 0 and 1").count() == len(rows)


def test_every_word_of_a_large_vocabulary_keeps_its_score(spark):
    # Made-up words, all of them toxic.
    insults = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=5), 110_000)]
    made = [(i, " ".join(insults) + " x" * i if i % 10 == 0 else "kind words" + " x" * i, int(i % 10 == 0)) for i in range(100)]
    model = toxicity.fit(spark.createDataFrame(made, "doc_id long, text string, toxic int"))
    assert model.words.keys() >= set(insults) and model.stems.keys() >= set(insults)


def test_labels_do_not_depend_on_where_stretches_begin():
    dice = np.random.default_rng(4)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    weights = dice.normal(0, 0.3, (3, language.BUCKETS + 3)).astype("f4")
    model = language.LanguageModel(("a", "b", "c"), weights, np.log(np.eye(3) * 0.9 + 0.05), {})
    texts = [dice.choice(vocabulary, length).tolist() for length in (300, 0, 5, 64, 65, 128, 1000)]
    found, owner = language.Labeller(model).probabilities(texts)
    for number, words in enumerate(texts):
        if words:
            factors = language.word_factors(len(words), language.word_features(words, {}), weights)[:, :, None]
            whole = language.forward_backward(factors, np.exp(model.transitions), np.ones((len(words), 1), bool))[0]
            assert np.allclose(found[:, owner == number], whole[:, :, 0], atol=1e-4)


def test_labels_match_a_sum_over_all_paths():
    dice = np.random.default_rng(3)
    emissions, transitions = dice.random((2, 4, 1)) + 0.1, dice.random((2, 2)) + 0.1
    found, expected = language.forward_backward(emissions, transitions, np.ones((4, 1), bool), switches=True)
    labels, switches, total = np.zeros((2, 4)), np.zeros((2, 2)), 0.0
    for path in itertools.product(range(2), repeat=4):
        weight = np.prod([emissions[label, at, 0] for at, label in enumerate(path)]) * np.prod([transitions[pair] for pair in itertools.pairwise(path)])
        total += weight
        for at, label in enumerate(path):
            labels[label, at] += weight
        for pair in itertools.pairwise(path):
            switches[pair] += weight
    assert np.allclose(found[:, :, 0], labels / total) and np.allclose(expected, switches / total)


def test_long_words_that_differ_everywhere_are_told_apart(spark):
    # The Thue-Morse sequence and its opposite look equal to any polynomial hash modulo a power of two.
    marks = [bin(i).count("1") % 2 for i in range(1024)]
    same = " ".join(f"w{i}" for i in range(34))
    texts = [f"{same} {''.join('ab'[mark ^ flip] for mark in marks)}" for flip in (0, 1)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row.n_removed for row in passages.without_repeats(table).collect()] == [0, 0]
    assert passages.without_repeats(table.union(table.selectExpr("doc_id + 2", "text"))).where("n_removed = 35").count() == 4


def test_sizes_and_checksums_of_shards(docs, rows):
    placed = {row.doc_id: row for row in sharding.place(docs, shards=5).collect()}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        assert (placed[doc_id].size, placed[doc_id].text_crc32) == (len(data) + 16, zlib.crc32(data))


def test_targets_of_the_mix(docs, rows):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip(sorted(sizes, key=lambda source: (source is None, source)), itertools.cycle((5, 2, 1))))
    total, targets = 1.5 * sum(sizes.values()), {}
    while len(targets) < len(sizes):
        rest = {source: weight for source, weight in weights.items() if source not in targets}
        left = total - sum(targets.values())
        shares = {source: left * weight / sum(rest.values()) for source, weight in rest.items()}
        over = {source: 2.0 * sizes[source] for source in rest if shares[source] > 2 * sizes[source]}
        targets |= over or shares
    source_of = {row[0]: row[3] for row in rows}
    for row in mixing.mix(docs).collect():
        assert row.source_size == sizes[source_of[row.doc_id]] and row.target == pytest.approx(targets[source_of[row.doc_id]])


def test_good_rows_keep_their_columns(spark):
    made = [(i, "fine words here" if i % 2 else "BAD WORDS HERE", i % 2, 99, i) for i in range(40)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int, score int, predicted int")
    kept = quality.keep_good(table, quality.fit(table))
    assert kept.columns == table.columns and sorted(map(tuple, kept.collect())) == [row for row in made if row[2]]
    assert quality.keep_good(table.where("false"), quality.fit(table)).count() == 0
