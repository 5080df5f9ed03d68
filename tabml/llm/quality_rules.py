"""A quality classifier made of short rules over statistics of a text.

Trees are grown on a sample of labelled documents.  Every path in them is a rule,
such as "few distinct words and many capitals".  A logistic regression with a lasso
penalty then keeps the few rules that matter.  What is left is a column expression,
so Spark's own functions score all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.storage import saved

#: Statistics by name, with a bound each: above the first number, or up to the second.
Rule = frozenset[tuple[str, float, float]]


@dataclass(frozen=True)
class Training:
    """Bounds and settings of a fit; labels beyond the bound are left out of it."""

    documents: int = 20_000  # labelled documents, the first in an order by hash
    trees: int = 20
    depth: int = 3
    penalty: float = 0.001  # of the lasso: the higher, the fewer rules stay


@dataclass(frozen=True)
class RuleModel:
    """Weights of rules, and what a text gets that follows none of them, all in log odds."""

    weights: dict[Rule, float]
    base: float

    def score(self) -> Column:
        """Chance of label 1 as an expression over the columns of ``statistics``."""
        fired = (F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items())
        return 1 / (1 + F.exp(-reduce(Column.__add__, fired, F.lit(self.base))))


def statistics(text: Column) -> dict[str, Column]:
    """What the rules are about; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words, lines = F.split(trimmed, r"\s+"), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))
    return {
        "words": F.when(trimmed == "", 0.0).otherwise(F.size(words).cast("double")),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "word_length": F.length(text) / F.size(words),
        "line_words": F.size(words) / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "symbols": F.regexp_count(text, F.lit(r"""[^\p{L}\p{M}\p{N}\s.,;:'"()-]""")) / chars,
    }


def holds(rule: Rule) -> Column:
    """Whether a text follows a rule, as an expression over the columns of ``statistics``."""
    bounds = []
    for name, low, high in sorted(rule):
        bounds += [F.col(name) > low] if low > -math.inf else []
        bounds += [F.col(name) <= high] if high < math.inf else []
    return reduce(Column.__and__, bounds)


def _paths(node, names: list[str], bounds: dict[str, tuple[float, float]]) -> Iterator[Rule]:
    """The rules of all paths that start at the root of a tree and reach ``node`` or one below it."""
    if bounds:
        yield frozenset((name, *both) for name, both in bounds.items())
    if node.subtreeDepth():
        name, cut = names[node.split().featureIndex()], node.split().threshold()
        low, high = bounds.get(name, (-math.inf, math.inf))
        yield from _paths(node.leftChild(), names, bounds | {name: (low, min(high, cut))})
        yield from _paths(node.rightChild(), names, bounds | {name: (max(low, cut), high)})


def fit(rows: DataFrame, names: list[str], training: Training = Training()) -> RuleModel:
    """Fit rules to ``rows`` with the statistics ``names`` and ``label`` 0 or 1.

    With one label only, every text gets the same chance.
    """
    known = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = known.get(1.0, 0), known.get(0.0, 0)
    odds = math.log((good + 0.5) / (bad + 0.5))
    if not good or not bad:
        return RuleModel({}, odds)
    forest = RandomForestClassifier(
        labelCol="label", numTrees=training.trees, maxDepth=training.depth, featureSubsetStrategy="onethird", seed=0
    ).fit(rows.select("label", array_to_vector(F.array(*names)).alias("features")))
    roots = (tree._call_java("rootNode") for tree in forest.trees)
    # Trees often agree on a path; it is one rule.
    rules = list(dict.fromkeys(rule for root in roots for rule in _paths(root, names, {})))
    if not rules:
        return RuleModel({}, odds)
    followed = F.array(*[F.when(holds(rule), 1.0).otherwise(0.0) for rule in rules])
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=training.penalty).fit(
        rows.select("label", array_to_vector(followed).alias("features"))
    )
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleModel(weights, float(lasso.intercept))


def train(
    docs: DataFrame,
    labels: DataFrame,
    training: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleModel:
    """Fit rules to a bounded sample of labelled documents.

    ``labels`` names documents by ``id_col`` and marks good ones with 1.  Null
    labels are ignored; an id with both labels counts as 0.
    """
    known = labels.select(F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("double").alias("label"))
    sample = known.dropna().groupBy("_id").agg(F.min("label").alias("label"))
    sample = sample.orderBy(F.xxhash64("_id"), "_id").limit(training.documents)
    found = statistics(F.col(text_col))
    rows = docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select(
        "label", *[column.alias(name) for name, column in found.items()]
    )
    # A small table from many files: few tasks read it, again and again.
    return fit(saved(rows).coalesce(8), list(found), training)


def score_documents(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for good ones) of every row, from its whole text."""
    found = statistics(F.col(text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *[c.alias(name) for name, c in found.items()])
    return rows.select("doc_id", model.score().alias("score"))
