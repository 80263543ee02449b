"""Toxic passages by maximum-scoring segments.

Each word has a score: the log-odds that a document using it is toxic, learned
from labelled documents with a Dirichlet prior. The prior of a word is its stem
(its first letters), whose own prior is the corpus, so a rare word
says little by itself and an unseen form counts like its relatives. Words that
speak against toxicity, or not for it, cost a constant.

A single scan in linear time then finds all maximal segments whose summed
score cannot be raised by extending or cutting them (Ruzzo and Tompa, 1999).
The number of chance segments above a score falls off exponentially (Karlin and
Altschul, 1990); clean documents that the word scores have not seen tell how fast. This turns a
document's best segments into the probability that clean text of its length
holds such segments by chance, and that into the probability that the document is toxic.

Words are runs of letters in lower case. A text without words, or NULL, has no
segment and the lowest score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.storage import stored
from courtlake.llm.training_rows import bounded_sample
from courtlake.sources.workspace import checkpointed

MAX_TRAINING_ROWS = 100_000
STEM_LETTERS = 5
PRIOR = 4.0  # documents that a prior counts for
COST = 1.5
REPEAT_AFTER = 50  # words after which the same word counts again; the log-odds are by document
TOXIC_FROM = 0.3
SIGNIFICANT = 0.01
MEMO_WORDS = 300_000
LETTERS = r"\p{L}+"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``start, stop, score``, from left to right."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Open candidates: start, stop, sum before, sum after, and the nearest earlier one with a lower sum before.
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, stop, before, after = at, at + 1, sums[at], sums[at + 1]
        last = len(found) - 1
        while True:
            while last >= 0 and found[last][2] >= before:
                last = found[last][4]
            if last < 0 or found[last][3] >= after:
                break
            start, before, lower = found[last][0], found[last][2], found[last][4]
            del found[last:]
            last = lower
        found.append((start, stop, before, after, last))
    return [(start, stop, float(after - before)) for start, stop, before, after, _ in found]


class WordScores(dict):
    """Score of each word met so far."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        super().__init__()
        self.words, self.stems = words, stems
        self.split = regex.compile(LETTERS).findall

    def __missing__(self, word: str) -> float:
        value = self.words.get(word)
        if value is None:
            value = self.stems.get(word[:STEM_LETTERS], 0.0)
        self[word] = value = value - COST if value > 0 else -COST
        return value

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > MEMO_WORDS:
            self.clear()
        words = self.split((text or "").lower())
        scores = np.fromiter(map(self.__getitem__, words), "f8", len(words))
        counted: dict[str, int] = {}
        for at in np.flatnonzero(scores > 0).tolist():
            if at - counted.get(words[at], -REPEAT_AFTER) < REPEAT_AFTER:
                scores[at] = -COST
            else:
                counted[words[at]] = at
        return scores


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem log-odds, and how scores of chance segments are distributed."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0  # of the number of chance segments with rising score
    density: float = 0.01  # chance segments of any score per word
    toxic_share: float = 0.1
    toxic_evidence: float = 10.0  # mean evidence of toxic documents

    def evidence(self, scores: list[float], words: int) -> float:
        """Minus the log-probability that clean text of this length holds segments as good as its best ones.

        Takes the r best for the r that makes them least likely, by the distribution of the sum of the
        r highest segment scores (Karlin and Altschul, 1993); each further r halves what it is worth.
        """
        found, total, chance = 0.0, 0.0, math.log(self.density * max(words, 1))
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.decay * score - chance
            above = total + math.lgamma(r + 1)
            if r == 1:
                found = max(found, above if above > 30 else -math.log(-math.expm1(-math.exp(-max(above, -700.0))) or 5e-324))
            elif above > r * r:
                found = max(found, above - (r - 1) * math.log(above) + math.lgamma(r + 1) + math.lgamma(r) - r * math.log(2))
        return found

    def probability(self, evidence: float) -> float:
        """Toxic after this evidence, which is exponentially distributed among clean texts (mean 1) and toxic ones."""
        odds = math.log(self.toxic_share / (1 - self.toxic_share)) - math.log(self.toxic_evidence) + evidence * (1 - 1 / self.toxic_evidence)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def _log_odds(toxic: float, clean: float, share: float, expected: float) -> float:
    """Log-odds of a unit against the corpus, with a prior that expects the share ``expected``."""
    posterior = (toxic + PRIOR * expected) / (toxic + clean + PRIOR)
    return math.log(posterior / (1 - posterior)) - math.log(share / (1 - share))


def _word_counts(rows: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word occurs."""

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = regex.compile(LETTERS).findall
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                words = [(word, toxic) for text, toxic in zip(part["text"], part["toxic"]) for word in set(split((text or "").lower()))]
                yield pd.DataFrame(words, columns=["word", "toxic"])

    return rows.mapInPandas(words, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def segments(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, score, predicted, passages`` per document.

    ``passages`` lists every significant segment as ``start, stop`` (word numbers),
    ``score`` and ``chance``, the number of such segments expected in clean text of this length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        scores = WordScores(model.words, model.stems)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                values = scores.of(text)
                found = maximal_segments(values)
                score = model.probability(model.evidence([x[2] for x in found], len(values)))
                chances = [model.density * len(values) * math.exp(-model.decay * x[2]) for x in found]
                kept = [{"start": a, "stop": b, "score": s, "chance": c} for (a, b, s), c in zip(found, chances) if c <= SIGNIFICANT]
                rows.append((doc_id, len(values), score, int(score >= TOXIC_FROM), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "score", "predicted", "passages"])

    columns = "doc_id long, n_words long, score double, predicted int, passages array<struct<start:int,stop:int,score:double,chance:double>>"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, columns)


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from labelled texts (1: toxic), about ``max_rows`` at most.

    Equal texts count once. Two thirds of them give the word scores and one third the
    calibration. Without toxic or without clean rows nothing is ever found toxic.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    rows = bounded_sample(rows, "doc_id", max_rows).withColumn("digest", F.xxhash64("text"))
    # One id for each text, at most ``max_rows``: sent to all tasks, so that no text is shuffled.
    first = checkpointed(rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    rows = stored(rows.drop("digest").join(F.broadcast(first), "doc_id", "left_semi"))
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0
    learning = rows.where(~calibrating)
    counts = dict(learning.groupBy("toxic").count().collect())
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel({}, {}, toxic_share=1e-6)
    share = counts[1] / (counts[0] + counts[1])

    words = checkpointed(_word_counts(learning))
    words = words.withColumn("stem", F.substring("word", 1, STEM_LETTERS))
    stems = words.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only units that occur in toxic documents more often than the corpus does can score above the cost,
    # and only below such a stem does a clean word need a score of its own.
    above = F.col("toxic") > (F.col("toxic") + F.col("clean") + PRIOR) * share
    own = words.join(stems.where(above).select("stem", F.lit(True).alias("listed")), "stem", "left").where(above | F.col("listed"))
    stem_odds = {s: _log_odds(t, c, share, share) for s, t, c in stems.where(above).select("stem", "toxic", "clean").toLocalIterator()}
    stem_odds = {stem: odds for stem, odds in stem_odds.items() if odds > COST}
    word_odds = {}
    # The training sample bounds how many there are.
    for word, toxic, clean in own.select("word", "toxic", "clean").toLocalIterator():
        stem = stem_odds.get(word[:STEM_LETTERS], 0.0)
        expected = 1 / (1 + math.exp(-stem) * (1 - share) / share)
        word_odds[word] = _log_odds(toxic, clean, share, expected)
    model = ToxicityModel(word_odds, stem_odds)

    shared = rows.sparkSession.sparkContext.broadcast(model)

    def segment_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = WordScores(shared.value.words, shared.value.stems)
        for batch in batches:
            measured = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                values = scores.of(text)
                found = [x[2] for x in maximal_segments(values)]
                measured.append((toxic, len(values), found))
            yield pd.DataFrame(measured, columns=["toxic", "words", "found"])

    measured = checkpointed(rows.where(calibrating).mapInPandas(segment_scores, "toxic int, words long, found array<double>"))
    clean = measured.where("toxic = 0").agg(F.sum("words"), F.sum(F.size("found")), F.sum(F.aggregate("found", F.lit(0.0), lambda a, b: a + b))).first()
    n_words, found, summed = (x or 0 for x in clean)
    model = ToxicityModel(word_odds, stem_odds, (found + 1) / (summed + 1), (found + 1) / (n_words + 100), share)
    toxic = [model.evidence(row.found, row.words) for row in measured.where("toxic = 1").select("found", "words").collect()]
    return ToxicityModel(word_odds, stem_odds, model.decay, model.density, share, max(2.0, float(np.mean(toxic)) if toxic else 10.0))
