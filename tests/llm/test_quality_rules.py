"""Rules on made-up texts, and their accuracy on documents whose labels they never saw."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabml.llm import quality_rules, queries

INF = math.inf
LABELS = "doc_id long, quality int, text string"


def test_statistics(spark, make_docs):
    docs = make_docs(["One two.\nOne two.", "", None, " \n ", "AB !!"])
    found = quality_rules.statistics(F.col("text"))
    rows = docs.orderBy("doc_id").select(*[c.alias(name) for name, c in found.items()]).collect()
    assert [r.words for r in rows] == [4, 0, 0, 0, 2]
    assert rows[0].distinct_words == 0.5 and rows[0].distinct_lines == 0.5 and rows[0].line_words == 2
    assert rows[4].capitals == rows[4].symbols == 0.4


def test_a_rule_is_a_column(spark):
    rule = frozenset({("words", 2.0, INF), ("capitals", -INF, 0.5)})
    rows = spark.createDataFrame([(2.0, 0.1), (3.0, 0.5), (3.0, 0.6)], "words double, capitals double")
    model = quality_rules.RuleModel({rule: 2.0}, -1.0)
    scores = [r[0] for r in rows.select(model.score()).collect()]
    assert scores == pytest.approx([1 / (1 + math.exp(1)), 1 / (1 + math.exp(-1)), 1 / (1 + math.exp(1))])


@pytest.fixture(scope="module")
def labelled(make_docs, spark):
    rng = random.Random(1)
    words = "a plain sentence with some of its words in any order you like here".split()
    good = [" ".join(rng.sample(words, 12)) for _ in range(60)]
    bad = [" ".join(rng.choices(["BUY", "NOW!!", "$$$"], k=12)) for _ in range(40)]
    labels = spark.createDataFrame([(n, int(n < 60), "extra") for n in range(100)], LABELS)
    return make_docs(good + bad + [None, "", "x" * 300_000]), labels


def test_odd_documents_get_a_score(labelled):
    docs, labels = labelled
    model = quality_rules.train(docs, labels.union(labels).union(labels.selectExpr("doc_id", "null", "text").limit(1)))
    scores = {r.doc_id: r.score for r in quality_rules.score_documents(docs, model).collect()}
    assert len(scores) == 103 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[n] for n in range(60)) > 0.5 > max(scores[n] for n in range(60, 100))


def test_one_label_or_none(labelled):
    docs, labels = labelled
    for some, high in ((labels.where("quality = 1"), True), (labels.where("quality = 0"), False)):
        model = quality_rules.train(docs, some)
        assert not model.weights
        assert {r.score > 0.5 for r in quality_rules.score_documents(docs, model).collect()} == {high}
    model = quality_rules.train(docs, labels.limit(0))
    assert {r.score for r in quality_rules.score_documents(docs, model).collect()} == {0.5}
    assert quality_rules.score_documents(docs.limit(0), model).count() == 0


def test_held_out_documents_in_every_language(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    scores = queries.quality_scores(spark, mid_dir)
    assert scores.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = scores.join(labels, "doc_id").join(docs, "doc_id").where("held_out").collect()
    for quality, least in ((0, 0.8), (1, 0.95)):
        own = [r for r in rows if r.quality == quality]
        assert sum(r.predicted == quality for r in own) >= least * len(own)
    for lang in {r.lang for r in rows}:
        good = [r for r in rows if r.quality and r.lang == lang]
        assert sum(r.predicted for r in good) >= 0.9 * len(good)
