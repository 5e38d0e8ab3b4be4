"""A quality score from a sparse set of rules over text statistics.

Small trees are grown on labelled texts, and every path from a root to a node becomes a
rule: a few comparisons that all hold. A logistic model with an L1 penalty weighs the
rules and leaves most at zero. What remains is a short formula, which scores texts as a
Spark column, without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 6000
TREES = 16
DEPTH = 3
L1_PENALTY = 0.0003

_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")

#: (statistic, comparison, threshold)
Condition = tuple[str, str, float]


def statistics(text: Column) -> dict[str, Column]:
    """What the rules compare. A text without words counts as one empty word."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    without = lambda letters: F.char_length(text) - F.char_length(F.translate(text, letters, ""))
    return {
        "words": F.size(words).cast("double"),
        "word_length": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "symbols": without("#$%&*+/<=>@[\\]^_`{|}~") / chars,
        "stops": without(".!?") / chars,
        "digits": without("0123456789") / chars,
        "capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / chars,
        "lines": without("\n") / chars,
    }


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """From 0 to 1, over columns named like the statistics."""
        total = " + ".join([f"{self.intercept!r}D", *(f"if({_holds(rule)}, {weight!r}D, 0D)" for rule, weight in self.rules)])
        return F.expr(f"1 / (1 + exp(-({total})))")


def _holds(rule: tuple[Condition, ...]) -> str:
    return " and ".join(f"{name} {how} {at!r}D" for name, how, at in rule)


def _paths(tree: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path from the root of a tree, as Spark prints it, to another node."""
    found, path, depths = set(), [], []
    for line in tree.splitlines():
        if m := _CONDITION.match(line):
            while depths and depths[-1] >= len(m[1]):
                depths.pop()
                path.pop()
            depths.append(len(m[1]))
            path.append((names[int(m[2])], m[3], float(m[4])))
            found.add(tuple(sorted(path)))
    return found


def fit(docs: DataFrame, labels: DataFrame, *, texts: int = TRAINING_TEXTS, trees: int = TREES, penalty: float = L1_PENALTY, seed: int = 7) -> RuleModel:
    """A model from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    At most `texts` labels are used, those with the lowest hashes of their doc_id. If
    they are all alike, or there are none, the model gives every text the same score.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.withColumn("order", F.xxhash64("doc_id")).orderBy("order", "label").limit(texts).drop("order")
    measured = docs.join(F.broadcast(chosen), "doc_id").select("label", *(c.alias(n) for n, c in statistics(F.col("text")).items()))  # at most `texts` rows
    names = measured.columns[1:]
    rows = measured.collect()
    positive = sum(r["label"] for r in rows)
    if positive in (0, len(rows)):
        share = (positive + 1) / (len(rows) + 2)
        return RuleModel(math.log(share / (1 - share)), ())
    sample = docs.sparkSession.createDataFrame(sorted(rows), measured.schema).coalesce(1)
    grown = RandomForestClassifier(numTrees=trees, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="0.5", minInstancesPerNode=5)
    forest = grown.fit(sample.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = sorted(set().union(*(_paths(t.toDebugString, names) for t in forest.trees)))
    table = np.array(rows, dtype=float)
    holds = np.stack([_matches(rule, dict(zip(names, table.T[1:], strict=True))) for rule in rules], axis=1)
    intercept, weights = lasso(holds.astype(float), table[:, 0], penalty)
    return RuleModel(intercept, tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def _matches(rule: tuple[Condition, ...], values: dict[str, np.ndarray]) -> np.ndarray:
    return np.all([values[name] <= at if how == "<=" else values[name] > at for name, how, at in rule], axis=0)


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Intercept and weights of the logistic model with the least mean loss plus `penalty` times the sum of absolute weights."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    shrink = np.full(x.shape[1], rate * penalty)
    shrink[0] = 0
    now = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(steps):
        step = ahead - rate * x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x)
        new = np.sign(step) * np.maximum(np.abs(step) - shrink, 0)
        pace, before = (1 + math.sqrt(1 + 4 * pace * pace)) / 2, pace
        ahead = new + (before - 1) / pace * (new - now)
        now = new
    return float(now[0]), now[1:]


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """`docs` with `score`, which replaces a column of that name: how likely a text is of label 1.

    Only the text counts; null and empty texts get the score of a text without words.
    Repeated rows stay.
    """
    others = [c for c in docs.columns if c != "score"]
    measured = docs.select(F.struct(*others).alias("row"), *(c.alias(n) for n, c in statistics(F.col("text")).items()))
    return measured.select(*(F.col("row")[c].alias(c) for c in others), model.score().alias("score"))
