"""Language of every word, and of whole documents, by a conditional random field.

Texts may switch language within a sentence, so each word gets a label of its
own. What a word looks like (its beginning, ending, letter n-grams, and the
languages whose word list holds it) speaks for some languages, learned
transitions say how readily a text switches, and the forward-backward algorithm
combines both into a probability for each word and language. A document's score for a
language is the mean over its words.

The chain runs over stretches of ``STRETCH`` words, thousands of them side by
side in one array, so a very long text costs no more per word than a short one.
What the words before and after a stretch say about its ends is summed up first,
so the labels are those of one chain over the whole text.

Training texts are known by document only. Stretches of two documents are
therefore joined to give the model texts that switch. Words are runs of letters in lower case;
a text without letters, or NULL, is of undetermined language (``und``).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.training_rows import sample_per_group

UNDETERMINED = "und"
STRETCH = 64
BUCKETS = 1 << 16  # weights that hashed features share
MAX_TRAINING_ROWS = 2000
EPOCHS = 30
LEARNING_RATE = 0.3
SHRINKAGE = 1e-3
MEMO_WORDS = 200_000
WORDS_AT_ONCE = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")
#: Superscripts, fractions, Roman numerals and the like, which Python counts as word characters but not as digits.
NUMERALS = {ord(c): " " for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha() and not c.isdecimal()}
NUMERAL_CHARS = frozenset(map(chr, NUMERALS))


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    text = (text or "").lower()
    if not text.isascii() and not NUMERAL_CHARS.isdisjoint(text):
        text = text.translate(NUMERALS)
    return LETTERS.findall(text)


def word_features(words: list[str], lexicon: dict[str, tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Features of many words at once, as pairs of a word's number and a row of the weights.

    Letter pairs and triples include the blanks around a word, so those at its
    ends are affixes; the first and last three letters count as well. Their rows are hashed. The
    rows after ``BUCKETS`` stand for the word lists that hold a word.
    """
    marks = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4").astype("uint64")
    blank = marks == 32
    word = np.cumsum(blank) - 1
    owners, rows = [], []
    for length, factor in ((2, 0x9E3779B97F4A7C15), (3, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        parts = [slice(i, len(marks) - length + 1 + i) for i in range(length)]
        within = np.ones(max(0, len(marks) - length + 1), bool)
        for part in parts[1:-1]:
            within &= ~blank[part]
        if length == 2:
            within &= ~(blank[parts[0]] & blank[parts[1]])
        if length == 4:
            within &= blank[parts[0]] | blank[parts[-1]]
        at = np.flatnonzero(within)
        mixed = np.zeros(len(at), "uint64")
        for i in range(length):
            mixed = (mixed ^ marks[at + i]) * np.uint64(factor)
            mixed ^= mixed >> np.uint64(29)
        owners.append(word[at])
        rows.append((mixed % np.uint64(BUCKETS)).astype("int64"))
    listed = [(number, BUCKETS + label) for number, text in enumerate(words) for label in lexicon.get(text, ())]
    owner, row = np.array(listed, "int64").reshape(-1, 2).T
    return np.concatenate([*owners, owner]), np.concatenate([*rows, row])


def word_factors(count: int, features: tuple[np.ndarray, np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Emission factors (label, word): one for the likeliest label, less for the others."""
    owner, row = features
    scores = np.stack([np.bincount(owner, of_label[row], count) for of_label in weights])
    return np.exp(np.maximum(scores - scores.max(axis=0), -30.0))


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, real: np.ndarray, switches: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word and, where ``switches`` asks for them, expected transitions.

    ``emissions`` (label, place, sequence) and ``transitions`` are factors above
    zero; places (place, sequence) that are not ``real`` come last in their sequence.
    """
    ahead = np.empty_like(emissions)
    ahead[:, 0] = emissions[:, 0] / emissions[:, 0].sum(axis=0)
    for at in range(1, emissions.shape[1]):
        step = (transitions.T @ ahead[:, at - 1]) * emissions[:, at]
        ahead[:, at] = step / step.sum(axis=0)
    back = np.ones_like(emissions[:, 0])
    expected = np.zeros_like(transitions)
    for at in range(emissions.shape[1] - 1, 0, -1):
        coming = emissions[:, at] * back
        step = transitions @ coming
        if switches:
            expected += (ahead[:, at - 1] * (real[at] / (ahead[:, at - 1] * step).sum(axis=0))) @ coming.T
        ahead[:, at] *= back
        back = np.where(real[at], step / step.sum(axis=0), 1.0).astype(emissions.dtype)
    ahead[:, 0] *= back
    return ahead / ahead.sum(axis=0), expected * transitions


def join_stretches(emissions: np.ndarray, transitions: np.ndarray, real: np.ndarray, owner: np.ndarray) -> None:
    """Multiply into the ends of every stretch what the rest of its text says about them.

    Takes what ``forward_backward`` takes, and the text of each sequence; those of one text
    follow each other, and all but its last are full.
    """
    follows = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    if not len(follows):
        return
    # Weight of all paths through a stretch, by last and first label.
    parts = np.union1d(follows - 1, follows)
    k = len(transitions)
    through = np.eye(k, dtype=emissions.dtype)[:, :, None] * emissions[:, 0, parts][:, None]
    for at in range(1, emissions.shape[1]):
        step = (transitions.T @ through.reshape(k, -1)).reshape(through.shape) * emissions[:, at, parts][:, None]
        through = np.where(real[at, parts], step / step.sum(axis=(0, 1)), through)
    place = np.zeros(len(owner), "int64")
    place[parts] = np.arange(len(parts))
    # The nth stretches of all texts at once: forwards for what comes before, backwards for what comes after.
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    nth = follows - first[np.searchsorted(first, follows, "right") - 1]
    order = np.argsort(nth, kind="stable")
    rounds = np.split(follows[order], np.flatnonzero(np.diff(nth[order])) + 1)
    before, after = (np.ones((k, len(owner)), emissions.dtype) for _ in range(2))
    for now in rounds:
        message = transitions.T @ np.einsum("lfn,fn->ln", through[:, :, place[now - 1]], before[:, now - 1])
        before[:, now] = message / message.sum(axis=0)
    for now in reversed(rounds):
        message = transitions @ np.einsum("lfn,ln->fn", through[:, :, place[now]], after[:, now])
        after[:, now - 1] = message / message.sum(axis=0)
    emissions[:, 0] *= before
    emissions[:, -1] *= after


@dataclass(frozen=True)
class LanguageModel:
    """Labels, feature weights (label, row), log transitions and the labels whose word list holds a word."""

    labels: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, tuple[int, ...]]


class Labeller:
    """Label probabilities for the words of many texts; remembers the factors of words met before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.transitions = np.exp(model.transitions).astype("f4")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.table = np.ones((len(self.model.labels), 0), "f4")

    def probabilities(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (label, word) for the words of all texts in a row, and the number of each word's text."""
        if len(self.numbers) > MEMO_WORDS:
            self.forget()
        new = list(set(chain.from_iterable(texts)).difference(self.numbers))
        if new:
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            factors = word_factors(len(new), word_features(new, self.model.lexicon), self.model.weights)
            self.table = np.concatenate([self.table, factors.astype("f4")], axis=1)
        lengths = np.array([len(text) for text in texts], "int64")
        known = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), "int64", lengths.sum())
        stretches = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), lengths)
        # A word's place: its text's first stretch, then the word's number in the text.
        place = np.arange(len(known)) + np.repeat((np.cumsum(stretches) - stretches) * STRETCH - (np.cumsum(lengths) - lengths), lengths)
        sequence, at = np.divmod(place, STRETCH)
        shape = STRETCH, int(stretches.sum())
        real = np.zeros(shape, bool)
        real[at, sequence] = True
        factors = np.ones((len(self.table), *shape), "f4")
        factors[:, at, sequence] = self.table[:, known]
        join_stretches(factors, self.transitions, real, np.repeat(np.arange(len(texts)), stretches))
        return forward_backward(factors, self.transitions, real)[0][:, at, sequence], owner


def _train(texts: list[tuple[list[str], int]], labels: tuple[str, ...], lexicon: dict[str, tuple[int, ...]]) -> LanguageModel:
    """Weights and transitions by gradient ascent on the likelihood of switching stretches."""
    numbers: dict[str, int] = {}
    half = STRETCH // 2
    pieces = []
    for words, label in texts:
        known = np.array([numbers.setdefault(word, len(numbers)) for word in words], "int64")
        pieces += [(known[i : i + half], label) for i in range(0, len(known), half)]
    order = np.random.default_rng(0).permutation(len(pieces))
    places = np.full((STRETCH, -(-len(pieces) // 2)), -1, "int64")
    truth = np.zeros_like(places)
    for at, chosen in enumerate(order.tolist()):
        words, label = pieces[chosen]
        row = at // 2
        begin = int((places[:, row] >= 0).sum())
        places[begin : begin + len(words), row] = words
        truth[begin : begin + len(words), row] = label
    real, k, rows = places >= 0, len(labels), BUCKETS + len(labels)

    features = word_features(list(numbers), lexicon)
    observed = np.zeros((k, len(numbers)))
    np.add.at(observed, (truth[real], places[real]), 1.0)
    both = real[1:] & real[:-1]
    switches = np.zeros((k, k))
    np.add.at(switches, (truth[:-1][both], truth[1:][both]), 1.0)

    weights, transitions = np.zeros((k, rows)), np.zeros((k, k))
    seen, seen_switches = np.full((k, rows), 1e-8), np.full((k, k), 1e-8)
    total = max(1, int(real.sum()))
    for _ in range(EPOCHS):
        table = word_factors(len(numbers), features, weights)
        slope, slope_switches = observed.copy(), switches.copy()
        for at in range(0, places.shape[1], 4096):
            part, here = places[:, at : at + 4096], real[:, at : at + 4096]
            found, expected = forward_backward(np.where(here, table[:, part], 1.0), np.exp(transitions), here, switches=True)
            for i in range(k):
                slope[i] -= np.bincount(part[here], found[i][here], len(numbers))
            slope_switches -= expected
        owner, row = features
        gradient = np.stack([np.bincount(row, of_label[owner], rows) for of_label in slope]) / total - SHRINKAGE * weights / BUCKETS
        slope_switches = slope_switches / total - SHRINKAGE * transitions
        seen, seen_switches = seen + gradient**2, seen_switches + slope_switches**2
        weights = weights + LEARNING_RATE * gradient / np.sqrt(seen)
        transitions = transitions + LEARNING_RATE * slope_switches / np.sqrt(seen_switches)
    return LanguageModel(labels, weights.astype("f4"), transitions, lexicon)


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``max_rows`` texts of known language, evenly from each; other rows are left out.

    The sample is what passes through Spark's driver.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = dict(rows.groupBy("lang").count().collect())
    labels = tuple(sorted(counts))
    chosen = sample_per_group(rows, "doc_id", "lang", counts, max_rows // max(1, len(labels)))
    texts = [(words_of(row.text), labels.index(row.lang)) for row in chosen.orderBy("lang", "doc_id").select("lang", "text").collect()]
    lexicon: dict[str, tuple[int, ...]] = {}
    for number in range(len(labels)):
        # Words of half the texts only, so that the model also learns to do without the lists.
        counted = pd.Series([word for words, label in texts[::2] if label == number for word in set(words)], dtype=object).value_counts()
        for word in sorted(counted.index[counted > 2]):
            lexicon[word] = (*lexicon.get(word, ()), number)
    texts = [(words, label) for words, label in texts if words]
    if not texts:
        return LanguageModel((UNDETERMINED,), np.zeros((1, BUCKETS + 1), "f4"), np.zeros((1, 1)), {})
    return _train(texts, labels, lexicon)


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[list[str]]]]:
    """Ids and words of some texts at a time, ``WORDS_AT_ONCE`` words or one longer text."""
    for batch in batches:
        ids, words, waiting = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids.append(doc_id)
            words.append(words_of(text))
            waiting += len(words[-1])
            if waiting > WORDS_AT_ONCE:
                yield ids, words
                ids, words, waiting = [], [], 0
        if ids:
            yield ids, words


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, languages`` per document.

    ``languages`` gives the share of every learned language, for texts that switch;
    the greatest share is the score, and 0 where the language is undetermined.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller, labels = Labeller(shared.value), shared.value.labels
        for ids, words in _in_parts(batches):
            found, owner = labeller.probabilities(words)
            counts = np.bincount(owner, minlength=len(ids))
            shares = np.stack([np.bincount(owner, of_label, len(ids)) for of_label in found], axis=1) / np.maximum(counts, 1)[:, None]
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(ids, dtype="Int64"),
                    "lang_pred": np.where(counts > 0, np.array(labels, dtype=object)[shares.argmax(axis=1)], UNDETERMINED),
                    "score": np.minimum(shares.max(axis=1), 1.0),
                    "languages": [dict(zip(labels, row)) if count else {} for row, count in zip(shares.tolist(), counts)],
                }
            )

    columns = "doc_id long, lang_pred string, score double, languages map<string,double>"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, columns)


def label_words(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, words, languages`` per document: every word in lower case and, at the same place, its language.

    Both arrays are empty for texts without letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller, labels = Labeller(shared.value), np.array(shared.value.labels, dtype=object)
        for ids, words in _in_parts(batches):
            found, _ = labeller.probabilities(words)
            ends = np.cumsum([len(text) for text in words])[:-1]
            languages = [part.tolist() for part in np.split(labels[found.argmax(axis=0)], ends)]
            yield pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "words": words, "languages": languages})

    columns = "doc_id long, words array<string>, languages array<string>"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, columns)
