"""Preparation jobs against their reference SQL, plus the row rules on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from tabml.functions.columns import client_title, extract_title, group_size, indicator
from tabml.plans import preparation as prep

JOBS = {
    "preprocess_passengers": prep.preprocess_passengers,
    "tag_and_union_sources": prep.tag_and_union_sources,
    "extract_titles": prep.extract_titles,
    "extract_titles_scoring_rule": prep.extract_titles_scoring_rule,
    "fill_cabin_sentinel": prep.fill_cabin_sentinel,
    "column_means": prep.column_means_of_files,
    "derive_family_features": prep.derive_family_features,
    "prepare_scoring_records": prep.prepare_scoring_records,
    "head_by_key": prep.head_by_key,
    "append_batches_by_name": prep.append_batches_by_name,
}


def test_title_rules(spark):
    names = ["Doe, Mr. Al", "Roe, the Countess. of X", "de St. Croix, Mrs. Bo", "no title", None,
             "Éva, Mme. X", "Kim,  Dr. Lee"]
    df = spark.createDataFrame([(n,) for n in names], "Name string")
    rows = df.select("Name", extract_title("Name").alias("t"), client_title("Name").alias("c")).collect()
    got = {r.Name: (r.t, r.c) for r in rows}
    assert got["Doe, Mr. Al"] == ("Mr", "Mr")
    assert got["Roe, the Countess. of X"] == ("Countess", "the Countess")
    assert got["de St. Croix, Mrs. Bo"] == ("St", "Mrs")
    assert got["no title"] == ("", "Mr")
    assert got[None] == (None, "Mr")
    assert got["Kim,  Dr. Lee"] == ("Dr", "Dr")


def test_family_features_null_propagation(spark):
    df = spark.createDataFrame([(0, 0), (1, 2), (None, 1), (0, None)], "SibSp int, Parch int")
    size = group_size("SibSp", "Parch")
    rows = df.select(size.alias("s"), indicator(size == 1).alias("a")).collect()
    assert [(r.s, r.a) for r in rows] == [(1, 1), (4, 0), (None, 0), (None, 0)]


def test_preprocess_keeps_every_row_and_fills(spark, small_dir):
    out = prep.preprocess_passengers(spark, small_dir)
    train, test = prep.read_raw(spark, small_dir)
    assert out.count() == train.count() + test.count()
    missing = out.filter(F.col("Age").isNull() | F.isnan("Age") | F.col("Fare").isNull()
                         | F.col("Embarked").isNull()).count()
    assert missing == 0
    assert out.filter((F.col("source") == "test") & F.col("Survived").isNotNull()).count() == 0


def test_impute_mean_skips_null_and_nan(spark):
    from tabml.operators.prep import impute_mean

    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "Age double")
    assert [r.Age for r in impute_mean(df, ["Age"]).collect()] == [1.0, 2.0, 2.0, 3.0]


def test_align_and_append_by_name(spark):
    from tabml.operators.prep import append_batch, split_labelled

    history = spark.createDataFrame([(1, 0, "a")], "k long, y int, t string")
    incoming = spark.createDataFrame([("b", 2)], "t string, k long")
    out = append_batch(history, incoming).collect()
    assert [tuple(r) for r in out] == [(1, 0, "a"), (2, None, "b")]
    labelled, unlabelled = split_labelled(append_batch(history, incoming), "y")
    assert labelled.count() == 1 and unlabelled.count() == 1
