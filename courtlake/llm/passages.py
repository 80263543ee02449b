"""Remove passages that occur more than once anywhere in the corpus.

A passage is a window of ``window`` consecutive words; every word that lies in
a window whose words also start at another place is removed, in all places.

The search goes from short windows to long ones and extends only what repeats:

1. *Seeds.* Of the eight-word windows inside each full window the one with the smallest
   hash is its seed. Equal windows have equal seeds at equal places, and
   neighbouring windows mostly share one, so about one word in twelve starts a seed.
2. *Spans.* A seed is extended to the stretch of all full windows it stands for,
   up to twice their length. Where the whole stretch occurs again, all of its
   windows do, and no further look is needed. This settles the inside of copies.
3. *Windows.* Different stretches around the same seed may still share some
   windows. Only these are taken apart, each different stretch once.

A seed without a second occurrence drops out after the first step. Windows are told apart by
128-bit hashes of their words. Rows are counted before they are shuffled, and
no group of equal windows is ever gathered in one place.

Words are separated by ASCII white space and otherwise unchanged; a NULL text has none.
Documents with fewer words than a window stay whole. Ids must be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from courtlake.llm.storage import stored
from courtlake.sources.workspace import checkpointed

WINDOW = 35
SEED_WORDS = 8
STRETCH = 1 << 20  # windows looked at together in a very long text
MEMO_WORDS = 500_000
PLACE_BITS = 22
DOCS_AT_ONCE = 256


class WordHashes(dict):
    """128-bit hashes of words, those met before remembered."""

    def __missing__(self, word: bytes) -> bytes:
        self[word] = value = xxh3_128_digest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The two halves of the hash (half, word) of every word of a text."""
        if len(self) > MEMO_WORDS:
            self.clear()
        words = (text or "").encode("utf-8", "replace").split()
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<u8").reshape(-1, 2).T


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring (or overlapping) windows taken together."""
    x = left * np.uint64(0x9E3779B97F4A7C15) ^ (right + np.uint64(0x7F4A7C159E3779B9))
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every window of ``length`` words, by doubling the length as often as it fits.

    Halves of hashes are (half, word); each is taken further by itself.
    """
    have = 1
    while 2 * have <= length:
        words, have = _joined(words[..., :-have], words[..., have:]), 2 * have
    return _joined(words[..., : have - length], words[..., length - have :]) if have < length else words


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    have = 1
    while 2 * have <= length:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[: have - length], values[length - have :]) if have < length else values


def spans(words: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """Seeds of a text: the first and last window each stands for, its hash, and the hash of these windows together.

    A seed's hash is one half of 64 bits, as seeds that only look alike are told apart later.
    """
    found = [[np.empty(0, "i8")] * 5]
    for begin in range(0, words.shape[1] - window + 1, STRETCH):
        part = words[:, begin : begin + STRETCH + window - 1]
        whole, seeds = window_hashes(part, window), window_hashes(part[0], SEED_WORDS)
        # The place in the low bits makes the leftmost of equal seeds the smallest.
        places = np.uint64((1 << PLACE_BITS) - 1)
        ranked = seeds & ~places | np.arange(len(seeds), dtype="u8")
        chosen = (_sliding_minimum(ranked, window - SEED_WORDS + 1) & places).astype("i8")
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        shape = ((last - first) * window + chosen[first] - first).astype("u8")
        span = _joined(_joined(whole[:, first], whole[:, last]), shape)
        found.append([first + begin, last + begin, seeds[chosen[first]].view("i8"), *span.view("i8")])
    return [np.concatenate(column) for column in zip(*found)]


def _covered(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a stretch; how starts and stops pair up makes no difference."""
    edges = np.bincount(starts, minlength=length + 1) - np.bincount(stops, minlength=length + 1)
    return np.cumsum(edges[:length]) > 0


def _stretches_by_document(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def _find_spans(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[at : at + DOCS_AT_ONCE]
                found = [spans(hashes.of(text), window) for text in part["text"]]
                first, last, seed, span, more = (np.concatenate(column) for column in zip(*found))
                ids = np.repeat(part["doc_id"].to_numpy(), [len(x[0]) for x in found])
                yield pd.DataFrame({"doc_id": ids, "first": first, "last": last, "seed": seed, "span": span, "span_more": more})

    return docs.mapInPandas(run, "doc_id long, first int, last int, seed long, span long, span_more long")


def _window_hashes_at(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """``doc_id, start, hash, hash_more`` for the windows of the given stretches (counted in windows)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            batch = batch[batch["starts"].notna()]
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part, found = batch.iloc[at : at + DOCS_AT_ONCE], []
                for text, starts, stops in zip(part["text"], part["starts"], part["stops"]):
                    whole = window_hashes(hashes.of(text), window)
                    places = np.flatnonzero(_covered(starts, stops, whole.shape[1]))
                    found.append((places, *whole[:, places].view("i8")))
                starts, values, more = (np.concatenate(column) for column in zip(*found))
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(x[0]) for x in found]), "start": starts, "hash": values, "hash_more": more})

    # A left join, as in without_repeats: both then read the same shuffled texts.
    joined = docs.join(_stretches_by_document(stretches), "doc_id", "left")
    return joined.mapInPandas(run, "doc_id long, start int, hash long, hash_more long")


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, stop``: stretches of words covered by repeated windows; they may overlap."""
    span = ["span", "span_more"]
    found = stored(_find_spans(docs, window))
    by_seed = found.groupBy("seed").agg(F.count("*").alias("n"), ((F.min("span") != F.max("span")) | (F.min("span_more") != F.max("span_more"))).alias("mixed"))
    repeated = stored(found.join(checkpointed(by_seed.where("n > 1").drop("n")), "seed"))
    mixed = repeated.where("mixed")
    # Equal spans have equal lengths, so these three describe one real occurrence.
    one = [F.min("doc_id").alias("doc_id"), F.min_by("first", "doc_id").alias("first"), F.min(F.col("last") - F.col("first")).alias("more")]
    different = checkpointed(mixed.groupBy("seed", *span).agg(F.count("*").alias("n"), *one))
    copies = mixed.join(different.where("n > 1").select("seed", *span), ["seed", *span])
    whole = repeated.where("not mixed").unionByName(copies.select(repeated.columns))
    settled = whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + window).alias("stop"))

    apart = different.select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("more") + 1).alias("stop"))
    windows = _window_hashes_at(docs, apart, window)
    window_hash = ["hash", "hash_more"]
    again = windows.groupBy(*window_hash).agg(F.count("*").alias("n")).where("n > 1").select(*window_hash)
    single = windows.join(again, window_hash).select("doc_id", "start", (F.col("start") + window).alias("stop"))
    return settled.unionByName(single)


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` per document; kept words are joined by one blank.

    ``with_text`` set to false leaves out the last column, the only wide one.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in zip(batch["doc_id"], batch["text"], batch["starts"], batch["stops"]):
                words = (text or "").encode("utf-8", "replace").split()
                kept = words
                if starts is not None:
                    kept = [words[i] for i in np.flatnonzero(~_covered(starts, stops, len(words)))]
                joined = b" ".join(kept)
                row = doc_id, len(words), len(words) - len(kept), hashlib.sha256(joined).hexdigest()
                rows.append((*row, joined.decode()) if with_text else row)
            yield pd.DataFrame(rows, columns=names)

    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    names = [column.split()[0] for column in columns.split(", ")]
    return docs.join(_stretches_by_document(repeated_stretches(docs, window)), "doc_id", "left").mapInPandas(cut, columns)
