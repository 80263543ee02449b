"""Find and remove documents that hold passages of a benchmark, by suffix arrays.

A benchmark item occurs in a document where ``window`` consecutive words of it
do; an item with fewer words must occur as a whole. Words are runs of letters,
digits and characters beyond ASCII, with A to Z in lower case.

Documents are searched where they lie, some millions of words at a time (a
shard): a suffix array sorts all places of the shard by the words that follow. Every suffix
of every benchmark item is then looked up by binary search, word by word. Suffixes that
begin alike share the search. How many words of a place can be followed that way is the length
of its longest verbatim match. Words that no item has end a match, and so do documents;
runs of known words too short to hold any window are left out of the array.

The benchmark is sent to the tasks in blocks of bounded size, usually one. Every further
block costs one more pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

WINDOW = 10
SHARD_WORDS = 1 << 21
BLOCK_BYTES = 8 << 20  # of benchmark text that a task holds at a time
#: For every byte: itself, a small letter for A to Z, and a blank for ASCII characters that belong to no word.
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

FOUND = "doc_id long, n_words long, longest int, items array<string>, passages array<struct<start:int,stop:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()


def suffix_array(words: np.ndarray, symbols: int, depth: int) -> np.ndarray:
    """Places of all words above 0, sorted by the ``depth`` words from there on; what follows a 0 does not count.

    Sorts by as many words as fit into one number and then doubles this length; only places not yet told apart are sorted again.
    """
    bits = int(symbols).bit_length()
    have = max(1, min(62 // bits, depth))
    padded = np.concatenate([words.astype("i8"), np.zeros(have, "i8")])
    key, open_ = np.zeros(len(words), "i8"), np.ones(len(words), bool)
    for ahead in range(have):
        following = padded[ahead : ahead + len(words)]
        open_ &= following > 0
        key = key << bits | np.where(open_, following, 0)
    order = np.flatnonzero(words > 0)
    order = order[np.argsort(key[order])]
    # A place's rank is where its group of equals begins, counted from 1; 0 stands for places outside the array.
    rank = np.zeros(len(words) + 1, "i8")
    new = np.diff(key[order], prepend=-1) != 0
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) + 1
    at = np.arange(len(order))
    while have < depth:
        starts = np.append(np.flatnonzero(new), len(at))
        at = at[np.repeat(np.diff(starts) > 1, np.diff(starts))]
        if not len(at):
            break
        places = order[at]
        own, after = rank[places], rank[np.minimum(places + have, len(words))]
        sorted_ = np.lexsort((after, own))
        order[at] = places = places[sorted_]
        own, after = own[sorted_], after[sorted_]
        new = (np.diff(own, prepend=-1) != 0) | (np.diff(after, prepend=-1) != 0)
        rank[places] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        have *= 2
    return order


@dataclass(frozen=True)
class TestSuffixes:
    """The suffixes of a block of benchmark items in the order of their words."""

    ids: list[str]
    numbers: dict[bytes, int]  # of the words that occur, from 1
    words: np.ndarray  # of all items, with a 0 after each
    starts: np.ndarray  # of the suffixes
    items: np.ndarray  # each suffix's item
    windows: np.ndarray  # length of the window that begins with the suffix; 0: none
    depth: int  # words of the longest item

    @classmethod
    def of(cls, items: list[tuple[str, str | None]], window: int) -> TestSuffixes:
        numbers: dict[bytes, int] = {}
        texts = [[numbers.setdefault(word, len(numbers) + 1) for word in words_of(text)] for _, text in items]
        words = np.array([number for text in texts for number in (*text, 0)], "i8")
        lengths = np.array([len(text) for text in texts], "i8")
        begin = np.cumsum(lengths + 1) - lengths - 1
        depth = int(lengths.max(initial=0))
        starts = suffix_array(words, len(numbers) + 1, depth) if depth else np.empty(0, "i8")
        item = np.searchsorted(begin, starts, "right") - 1
        left = lengths[item] - (starts - begin[item])
        short = (lengths[item] < window) & (starts == begin[item])
        return cls([i for i, _ in items], numbers, words, starts, item, np.where(left >= window, window, np.where(short, left, 0)), depth)

    @property
    def shortest(self) -> int:
        return int(self.windows[self.windows > 0].min(initial=self.depth))


def _bisect(shard: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, ahead: int, word: np.ndarray) -> np.ndarray:
    """For each range of the suffix array, the first place whose word number ``ahead`` is not below ``word``."""
    low, high = low.copy(), high.copy()
    while (searching := np.flatnonzero(low < high)).size:
        middle = (low[searching] + high[searching]) // 2
        below = shard[order[middle] + ahead] < word[searching]
        low[searching[below]] = middle[below] + 1
        high[searching[~below]] = middle[~below]
    return low


def matches(shard: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, int, np.ndarray]]]:
    """Longest match at every place, which words lie in a window that occurs, and the windows: places, length and items.

    ``shard`` holds the words' numbers, 0 for words of no item and at least one after every document.
    """
    # Blank runs of known words that are too short for any window.
    edges = np.flatnonzero(np.diff(shard > 0, prepend=False, append=False))
    runs, ends = edges[::2], edges[1::2]
    keep = np.zeros(len(shard) + 1, "i8")
    enough = ends - runs >= tests.shortest
    keep[runs[enough]], keep[ends[enough]] = 1, -1
    shard = np.where(np.cumsum(keep[:-1]) > 0, shard, 0)

    longest, covered, windows = np.zeros(len(shard) + 1, "i8"), np.zeros(len(shard) + 1, "i8"), []
    order = suffix_array(shard, len(tests.numbers) + 1, tests.depth)
    shard = np.append(shard, np.zeros(tests.depth + 1, shard.dtype))
    # Suffixes still followed, the range of places that begin like each, and the number of that range.
    suffix = np.arange(len(tests.starts)) if len(order) else np.empty(0, "i8")
    low, high, group = np.zeros(len(suffix), "i8"), np.full(len(suffix), len(order)), np.zeros(len(suffix), "i8")
    for ahead in range(tests.depth):
        word = tests.words[tests.starts[suffix] + ahead]
        on = word > 0
        suffix, low, high, group, word = suffix[on], low[on], high[on], group[on], word[on]
        if not len(suffix):
            break
        first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(suffix))))
        begin = _bisect(shard, order, low[first], high[first], ahead, word[first])
        end = _bisect(shard, order, begin, high[first], ahead, word[first] + 1)
        # Every range that holds a place stands for one more word of its longest match.
        np.add.at(longest, begin, 1)
        np.add.at(longest, end, -1)
        on = (begin < end)[group]
        suffix, group = suffix[on], group[on]
        low, high = begin[group], end[group]
        whole = np.flatnonzero(tests.windows[suffix] == ahead + 1)
        for same in np.split(whole, np.flatnonzero(np.diff(group[whole])) + 1) if len(whole) else []:
            places = order[low[same[0]] : high[same[0]]]
            windows.append((places, ahead + 1, tests.items[suffix[same]]))
            np.add.at(covered, places, 1)
            np.add.at(covered, places + ahead + 1, -1)
        # A tail of the item is followed on, since longer matches may begin with it.
    at_place = np.zeros(len(longest), "i8")
    at_place[order] = np.cumsum(longest)[: len(order)]
    return at_place[:-1], np.cumsum(covered)[:-1] > 0, windows


def _search(docs: DataFrame, tests: TestSuffixes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tests)

    def rows_of(ids: list, shard: list[np.ndarray], tests: TestSuffixes) -> pd.DataFrame:
        lengths = np.array([len(words) - 1 for words in shard], "i8")
        begin = np.cumsum(lengths + 1) - lengths - 1
        longest, covered, windows = matches(np.concatenate(shard), tests)
        items: dict[int, set[int]] = {}
        for places, _, of_window in windows:
            for doc in np.unique(np.searchsorted(begin, places, "right") - 1).tolist():
                items.setdefault(doc, set()).update(of_window.tolist())
        rows = [(doc_id, int(n), 0, [], []) for doc_id, n in zip(ids, lengths)]
        for doc, found in items.items():
            here = slice(begin[doc], begin[doc] + lengths[doc])
            edges = np.flatnonzero(np.diff(covered[here], prepend=False, append=False)).tolist()
            passages = [{"start": start, "stop": stop} for start, stop in zip(edges[::2], edges[1::2])]
            rows[doc] = ids[doc], int(lengths[doc]), int(longest[here].max()), sorted({tests.ids[item] for item in found}), passages
        return pd.DataFrame(rows, columns=["doc_id", "n_words", "longest", "items", "passages"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tests = shared.value
        number = tests.numbers.get
        ids, shard, waiting = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = words_of(text)
                known = np.zeros(len(words) + 1, "i4")
                known[:-1] = np.fromiter(map(number, words, repeat(0)), "i4", len(words))
                ids.append(doc_id)
                shard.append(known)
                waiting += len(known)
                if waiting > SHARD_WORDS:
                    yield rows_of(ids, shard, tests)
                    ids, shard, waiting = [], [], 0
        if ids:
            yield rows_of(ids, shard, tests)

    return docs.mapInPandas(run, FOUND)


def covered_words(passages: str) -> Column:
    """Number of words in a column of passages, those in several counted once."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("words"))

    def add(sofar: Column, passage: Column) -> Column:
        fresh = F.greatest(F.lit(0), passage["stop"] - F.greatest(passage["start"], sofar["upto"]))
        return F.struct(F.greatest(sofar["upto"], passage["stop"]).alias("upto"), (sofar["words"] + fresh).alias("words"))

    return F.aggregate(F.array_sort(passages), start, add, lambda end: end["words"])


def overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, longest, items, passages`` per document.

    ``items`` lists the ids, as sorted text, of all items that occur; ``passages`` the stretches of
    words (``start``, ``stop``) that their windows cover, ``n_hit`` words in all; ``longest`` is the length of
    the longest verbatim match of a document with such windows, else 0.

    NULL texts and texts without words hold nothing, in documents as in items. Equal items count under each of their
    ids, an id that several items share once, and a NULL id as empty text. Document ids must be unique.
    An empty benchmark leaves every document clean.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    items = checkpointed(items.where("text is not null"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text")
        parts.append(_search(docs, TestSuffixes.of([tuple(row) for row in rows.collect()], window)))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        joined = lambda name: F.flatten(F.collect_list(name)).alias(name)
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("longest").alias("longest"), joined("items"), joined("passages"))
        found = found.withColumn("items", F.array_sort(F.array_distinct("items")))
    return found.select("doc_id", "n_words", covered_words("passages").alias("n_hit"), "longest", "items", "passages")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns kept, in which no item of the benchmark occurs."""
    hit = overlaps(docs, benchmark, doc_id=doc_id, **options).where("n_hit > 0").select(F.col("doc_id").alias("__hit"))
    return docs.join(hit, docs[doc_id] == hit["__hit"], "left_anti")
