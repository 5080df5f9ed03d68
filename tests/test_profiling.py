"""Input checks: reference SQL, and fingerprint laws on hand-made tables."""

import pytest
from pyspark.sql import functions as F

from tabml.plans import profiling as pf
from tabml.plans import training as tr
from tabml.plans.reference_sql import reference_sql
from tabml.sources.tables import read_table

from conftest import assert_same_rows


@pytest.mark.parametrize("name,job", [("batch_label_counts", pf.batch_label_counts),
                                      ("label_backfill_counts", pf.label_backfill_counts),
                                      ("conflicting_labels", pf.conflicting_labels),
                                      ("hash_holdout_split", tr.hash_holdout_split),
                                      ("assign_cv_folds", tr.assign_cv_folds),
                                      ("missing_value_profile", pf.missing_value_profile)])
def test_matches_reference_sql(spark, mid_dir, name, job):
    assert_same_rows(job(spark, mid_dir), reference_sql(name), mid_dir)


def _fp(df):
    return pf.content_fingerprint(df).first()


def test_fingerprint_laws(spark):
    rows = [(1, "a", None), (2, "", 1.5), (2, "", 1.5), (3, None, float("nan"))]
    schema = "k int, s string, x double"
    base = spark.createDataFrame(rows, schema)
    same = spark.createDataFrame(list(reversed(rows)), schema).repartition(3)
    assert _fp(base) == _fp(same)
    one_copy_less = spark.createDataFrame(rows[:2] + rows[3:], schema)
    assert _fp(base).content_hash != _fp(one_copy_less).content_hash
    null_vs_empty = spark.createDataFrame([(1, None, None)], schema), spark.createDataFrame([(1, "", None)], schema)
    assert _fp(null_vs_empty[0]).content_hash != _fp(null_vs_empty[1]).content_hash
    moved = spark.createDataFrame([("ab", "c")], "a string, b string"), spark.createDataFrame([("a", "bc")], "a string, b string")
    assert _fp(moved[0]).content_hash != _fp(moved[1]).content_hash


def test_fingerprint_reads_only_new_files(spark, small_dir, tmp_path):
    train = read_table(spark, small_dir, "passenger_train")
    path = f"{tmp_path}/passenger_train.parquet"
    train.repartition(3).write.parquet(path)

    def digests():
        return pf.FileDigests(spark, str(tmp_path), "passenger_train", f"{tmp_path}/ledger")

    assert len(digests().unread()) == 3
    assert digests().fingerprint().collect() == pf.content_fingerprint(train).collect()
    assert digests().unread() == []
    before = set(train.sparkSession.read.parquet(path).inputFiles())
    train.limit(5).coalesce(1).write.mode("append").parquet(path)
    added = set(spark.read.parquet(path).inputFiles()) - before
    assert [f.rsplit("/", 1)[1] for f in digests().unread()] == [f.rsplit("/", 1)[1] for f in added]
    assert digests().fingerprint().collect() == pf.content_fingerprint(spark.read.parquet(path)).collect()
    train.limit(0).write.mode("overwrite").parquet(path)
    assert digests().fingerprint().collect() == pf.content_fingerprint(train.limit(0)).collect()


def test_batch_fingerprints(spark, small_dir):
    batches = read_table(spark, small_dir, "passenger_batches")
    found = {r.batch_id: tuple(r)[1:] for r in pf.batch_fingerprints(spark, small_dir).collect()}
    assert sum(n for n, _ in found.values()) == batches.count()
    some = min(found)
    assert tuple(_fp(batches.filter(F.col("batch_id") == some))) == found[some]


def test_missing_profile_counts(spark):
    df = spark.createDataFrame([(None, " ", float("nan")), ("x", "", 1.0), ("y", "z", None)],
                               "a string, b string, c double")
    got = {r.column_name: (r.row_count, r.nulls, r.nans, r.blanks)
           for r in pf.missing_profile(df, "t").collect()}
    assert got == {"a": (3, 1, 0, 0), "b": (3, 0, 0, 2), "c": (3, 1, 1, 0)}


def test_fold_shares(spark, mid_dir):
    folds = tr.assign_cv_folds(spark, mid_dir)
    n = folds.count()
    shares = [r["count"] / n for r in folds.groupBy("fold").count().collect()]
    assert len(shares) == 3
    if n >= 3000:
        assert all(0.30 <= s <= 0.367 for s in shares)
    ids = folds.select("PassengerId")
    assert ids.distinct().count() == n
    holdout = tr.hash_holdout_split(spark, mid_dir).filter(F.col("split_name") == "holdout").select("PassengerId")
    assert ids.intersect(holdout).count() == 0


def test_train_val_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    fit, hold = tr.train_val_split(df, [0.8, 0.2], seed=42, key="k")
    assert fit.count() + hold.count() == 5000
    assert fit.intersect(hold).count() == 0
    again, _ = tr.train_val_split(df.repartition(7), [0.8, 0.2], seed=42, key="k")
    assert sorted(r.k for r in fit.collect()) == sorted(r.k for r in again.collect())
    assert 0.75 < fit.count() / 5000 < 0.85
    bucket_rows = tr.with_holdout_split(df, "k").filter("split_name = 'holdout'")
    assert bucket_rows.select("k").exceptAll(hold.select("k")).count() == 0


def test_key_bucket_fixed_values(spark):
    from tabml.functions.columns import key_bucket

    rows = spark.range(3).select(key_bucket("id", "42", 100).alias("b")).orderBy("id").collect()
    assert [r.b for r in rows] == [35, 68, 95]
