"""Vocabulary and encoded vectors: reference SQL and agreement with the fitted model stages."""

import pytest

from tabml.plans import encoding as en
from tabml.plans.reference_sql import reference_sql
from tabml.spec import PASSENGERS

from conftest import assert_same_rows


@pytest.mark.parametrize("name,job", [("category_vocabulary", en.category_vocabulary),
                                      ("unseen_categories", en.unseen_categories),
                                      ("one_hot_vectors", en.one_hot_vectors),
                                      ("assemble_feature_vectors", en.assemble_feature_vectors)])
def test_matches_reference_sql(spark, mid_dir, name, job):
    assert_same_rows(job(spark, mid_dir), reference_sql(name), mid_dir)


def test_fixture_vocabulary_and_vectors(spark):
    train = spark.createDataFrame([(x,) for x in ["b", "b", "a", "a", "c", None]], "s string")
    vocab = {r.category: (r.category_index, r.width) for r in en.vocabulary(train, ["s"]).collect()}
    assert vocab == {"a": (0, 3), "b": (1, 3), "c": (2, 3)}


def test_vectors_follow_vocabulary(spark, small_dir):
    vocab = en.category_vocabulary(spark, small_dir)
    width = {r.column_name: r.width for r in vocab.select("column_name", "width").distinct().collect()}
    index = {(r.column_name, r.category): r.category_index for r in vocab.collect()}
    vecs = en.one_hot_vectors(spark, small_dir)
    rows = vecs.collect()
    for r in rows:
        assert len(r.vector) == width[r.column_name]
        if r.category_index < width[r.column_name]:
            assert r.vector[r.category_index] == 1.0 and sum(r.vector) == 1.0
        else:
            assert sum(r.vector) == 0.0
    features = en.assemble_feature_vectors(spark, small_dir)
    lengths = {len(r.features) for r in features.collect()}
    assert lengths == {5 + sum(width[c] for c in PASSENGERS.categorical)}


def test_indexer_numbering_equals_vocabulary(spark, mid_dir):
    from tabml.operators.prep import split_by_source
    from tabml.plans.preparation import processed_passengers

    processed, _ = processed_passengers(spark, mid_dir)
    indexer = en.fitted_encoder(split_by_source(processed, "train")).stages[0]
    vocab = {(r.column_name, r.category): r.category_index for r in en.category_vocabulary(spark, mid_dir).collect()}
    for c, labels in zip(PASSENGERS.categorical, indexer.labelsArray):
        assert {(c, v): i for i, v in enumerate(labels)} == {k: i for k, i in vocab.items() if k[0] == c}
