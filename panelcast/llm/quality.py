"""Text quality by a sparse ensemble of rules.

Small decision trees over text statistics supply the candidate rules: every path
from a root is a conjunction of conditions such as "few distinct words and many
symbols". A logistic regression with an L1 penalty then weighs the rules and
drops most. What is left compiles to one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import text_arrays
from panelcast.llm.language_id import held_out
from panelcast.session import shared_dir

SAMPLE_ROWS = 20_000  # expected number of labelled documents that the rules are fitted on
TREES, DEPTH, PENALTY = 16, 4, 0.001
_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "newline": (10,),
            "stop": b".,;:", "shout": b"!?", "symbol": b"|#*<>{}[]\\/_=+~^@$%&", "other": range(128, 256)}
STATISTICS = ["log_bytes", "log_words", "word_bytes", "distinct_words", "distinct_phrases", "top_word", *_CLASSES]
_NONE = [0.0] * len(STATISTICS)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    members = np.zeros((len(_CLASSES), 256), bool)
    for row, chars in zip(members, _CLASSES.values()):
        row[list(chars)] = True
    for batch in batches:
        for at, data, offsets in text_arrays.runs(batch.column(1)):
            words, first = text_arrays.word_hashes(data, offsets)
            n_bytes, n_words = np.diff(offsets), np.diff(first)
            out = np.zeros((len(n_bytes), len(STATISTICS)))
            out[:, 0], out[:, 1], out[:, 2] = np.log1p(n_bytes), np.log1p(n_words), n_bytes / np.maximum(n_words, 1)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                if a < b:
                    own, phrases = words[a:b], text_arrays.mix(words[a : b - 1]) ^ words[a + 1 : b]
                    counts = np.unique(own, return_counts=True)[1]
                    out[i, 3:6] = len(counts) / (b - a), len(np.unique(phrases)) / max(1, len(phrases)), counts.max() / (b - a)
            filled = n_bytes > 0
            if filled.any():
                for k, row in enumerate(members):
                    out[filled, 6 + k] = np.add.reduceat(row[data], offsets[:-1][filled], dtype=np.int64) / n_bytes[filled]
            ends = np.arange(len(out) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + len(out)], pa.ListArray.from_arrays(ends, out.ravel())], ["key", "statistics"])


def with_statistics(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Statistics of every whole ``text`` as the array ``statistics``, in the order of ``STATISTICS``; ``key`` comes along."""
    return documents.select(F.col(key), F.col("text").cast("string")).mapInArrow(
        _statistics, f"key {documents.schema[key].dataType.simpleString()}, statistics array<double>")


Rule = tuple[tuple[int, str, float], ...]


def tree_rules(printed: str) -> list[Rule]:
    """The conjunctions on all paths of a printed decision tree, inner nodes included."""
    path: list[tuple[int, str, float]] = []
    rules = []
    for line in printed.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules.append(tuple(c for _, c in path))
    return rules


def _holds(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    met = F.lit(True)
    for statistic, comparison, bound in rule:
        value = F.get("statistics", F.lit(statistic))
        met &= value <= bound if comparison == "<=" else value > bound
    return met.cast("double")


def fit(labelled: DataFrame) -> tuple[float, dict[Rule, float]]:
    """Fit rules on ``(doc_id, text, quality)``: the intercept and the weight of each rule kept.

    About ``SAMPLE_ROWS`` documents are read, chosen by a hash of ``doc_id``. With
    labels of one kind only, no rule is kept and the intercept states that kind.
    """
    labelled = labelled.where("quality is not null")
    rows = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, SAMPLE_ROWS / max(rows, 1)) * (1 << 20))
    keyed = with_statistics(sample.withColumn("_label", F.col("quality").cast("double")), "_label")
    training = keyed.select(F.col("key").alias("label"), "statistics", array_to_vector("statistics").alias("features")).coalesce(4).checkpoint()
    kinds = [r.label for r in training.select("label").distinct().collect()]
    if len(kinds) < 2:
        return (4.0 if kinds == [1.0] else -4.0 if kinds else 0.0), {}
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, minInstancesPerNode=5).fit(training)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    indicators = training.select("label", array_to_vector(F.array(*map(_holds, rules))).alias("features")).checkpoint()
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(indicators)
    return model.intercept, {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}


def score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The fitted ensemble as an expression over the column ``statistics``: the chance of good quality."""
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total += _holds(rule) * weight
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels`` of those that aren't held out."""
    shared_dir(spark)
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    labelled = documents.where(~held_out()).select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    found = with_statistics(documents).withColumn("score", score(*fit(labelled)))
    return found.select(F.col("key").alias("doc_id"), held_out("key").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
