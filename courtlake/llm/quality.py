"""Text quality as a short list of weighted rules.

A small forest of shallow trees looks at statistics of labelled texts. Every
path from a root to a node is a conjunctive rule, such as "few different
words and many symbols". A logistic regression with a lasso penalty
then weighs the rules and drops most of them. What remains is compiled into one
Spark column expression, so scoring is plain column arithmetic inside
the JVM, and the rules can be read and printed.

Statistics of a NULL or empty text are those of a text without words. Only the
text is an input; the labels are joined by id for training alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.storage import stored
from courtlake.llm.training_rows import bounded_sample
from courtlake.sources.workspace import checkpointed

MAX_TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002
SEED = 7
GOOD_FROM = 0.5

# One condition of a rule: statistic, whether it must be above the threshold, threshold.
Condition = tuple[str, bool, float]


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``__stats``: shares and means that describe how a text is written."""
    content = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "))
    left = lambda pattern: F.length(F.regexp_replace("__text", pattern, "")).cast("double")
    words = F.size("__words").cast("double")
    twice = F.zip_with(F.slice("__words", 1, F.greatest(F.size("__words") - 1, F.lit(0))), F.slice("__words", 2, F.size("__words")), lambda a, b: a == b)
    part = lambda count, whole: F.when(whole > 0, count / whole).otherwise(0.0)
    length = F.length("__text").cast("double")
    statistics = F.struct(
        F.log1p(words).alias("log_words"),
        part(length, words).alias("word_length"),
        part(length - left(r"\p{Lu}+"), length).alias("upper_case"),
        part(left(r"[\p{L}\p{N} ]+"), length).alias("symbols"),
        part(length - left(r"\p{N}+"), length).alias("digits"),
        part(F.size(F.array_distinct("__words")).cast("double"), words).alias("different_words"),
        part(F.size(F.filter(twice, lambda same: same)).cast("double"), words).alias("doubled_words"),
    )
    prepared = docs.withColumn("__text", content)
    prepared = prepared.withColumn("__words", F.filter(F.split("__text", " "), lambda word: word != ""))
    return prepared.withColumn("__stats", statistics).drop("__text", "__words")


@dataclass(frozen=True)
class RuleEnsemble:
    """Conjunctive rules with their weights."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 from the column ``__stats``."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        lines = [f"{weight:+.3f}  " + " and ".join(f"{n} {'>' if above else '<='} {t:.4g}" for n, above, t in conditions) for conditions, weight in self.rules]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def _holds(conditions: tuple[Condition, ...]) -> Column:
    tests = [F.col(f"__stats.{name}") > limit if above else F.col(f"__stats.{name}") <= limit for name, above, limit in conditions]
    return reduce(and_, tests)


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The paths to all nodes but the roots, read from the printed form of a forest."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        elif found:
            indent = len(found[1])
            path = [step for step in path if step[0] < indent] + [(indent, (names[int(found[2])], found[3] == ">", float(found[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from labelled texts (label 0 or 1), at most about ``max_rows`` of them.

    Rows without a label are left out. With one class only, or none, every text gets that class's
    share as its score (one half if there are no rows).
    """
    rows = bounded_sample(labelled.where(F.col(label).isNotNull()), doc_id, max_rows)
    rows = with_statistics(rows.select(doc_id, F.col(text).alias("text"), F.col(label).cast("double").alias("label")))
    rows = checkpointed(rows.select("label", "__stats"))
    count, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, count):
        return RuleEnsemble((), (0.0 if not count else 6.0 if good else -6.0))
    names = rows.schema["__stats"].dataType.names
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows.select("label", "__stats.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=SEED).fit(assembled)
    rules = sorted(tree_rules(forest.toDebugString, names))
    columns = [_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    tested = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(rows.select("label", *columns))
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60).fit(tested.select("label", "features").cache())
    weights = [float(w) for w in model.coefficients.toArray()]
    return RuleEnsemble(tuple((rule, weight) for rule, weight in zip(rules, weights) if weight), float(model.intercept))


def score(docs: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from one half on), in place of columns of these names."""
    scored = with_statistics(docs, text).withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")).drop("__stats")


def keep_good(docs: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score one half or more, all columns as they were.

    Scores are stored first: a filter on the rules themselves would compute the statistics again for each of them.
    """
    scored = with_statistics(docs, text).withColumn("__score", model.score()).drop("__stats")
    return stored(scored).where(F.col("__score") >= GOOD_FROM).select(*docs.columns)
