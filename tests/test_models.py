"""Model invariants: reproducible fits, reload equality, consistent scoring paths, sane metrics."""

import pytest
from pyspark.sql import functions as F

from tabml.plans import scoring, training
from tabml.plans.training import load_model, predictions
from tabml.spec import PASSENGERS


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    return training.train_passengers(spark, mid_dir)


def test_report_row(trained):
    r = trained.report.first()
    assert r.auc > 0.7
    assert r.holdout_rows > 0 and 0 <= r.holdout_positives <= r.holdout_rows
    for v in (r.accuracy, r.class1_precision, r.class1_recall, r.class1_f1, r.cv_auc):
        assert 0.0 <= v <= 1.0


def test_grid_has_one_best(spark, mid_dir, trained):
    grid = training.grid_search_results(spark, mid_dir).collect()
    assert len(grid) == 4 and sum(r.is_best for r in grid) == 1
    for r in grid:
        assert len(r.fold_aucs) == 3 and r.mean_auc == pytest.approx(sum(r.fold_aucs) / 3)
    best = max(grid, key=lambda r: (r.mean_auc, -r.num_trees, -r.max_depth))
    assert best.is_best


def test_importances_sum_to_one(spark, mid_dir, trained):
    rows = training.feature_importances(spark, mid_dir).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)
    assert [r.feature_name for r in rows[:5]] == ["Age", "Fare", "Pclass", "FamilySize", "IsAlone"]


def test_reloaded_model_predicts_the_same_and_raw_equals_processed(spark, mid_dir, trained):
    processed = scoring.score_processed_test(spark, mid_dir)
    raw = scoring.score_raw_passengers(spark, mid_dir)
    a = {r.PassengerId: (round(r.probability, 12), r.prediction) for r in processed.collect()}
    b = {r.PassengerId: (round(r.probability, 12), r.prediction) for r in raw.collect()}
    assert a == b
    from tabml.operators.prep import split_by_source
    from tabml.plans.preparation import processed_passengers

    rows, _ = processed_passengers(spark, mid_dir)
    test_rows = split_by_source(rows, "test")
    before = predictions(trained.tuned.model, test_rows, ["PassengerId"]).collect()
    after = predictions(load_model(trained.model_path), test_rows, ["PassengerId"]).collect()
    assert sorted(before) == sorted(after)


def test_row_alone_scores_the_same(spark, mid_dir, trained):
    model = load_model(trained.model_path)
    from tabml.plans.preparation import read_raw

    _, test = read_raw(spark, mid_dir)
    all_scores = {r.PassengerId: r.prediction for r in scoring.score_raw(model, test).collect()}
    one = test.orderBy("PassengerId").limit(1)
    alone = scoring.score_raw(model, one).first()
    assert all_scores[alone.PassengerId] == alone.prediction


def test_fixed_forest_is_reproducible(spark, mid_dir):
    a = training.fit_forest_fixed_params(spark, mid_dir).collect()
    b = training.fit_forest_fixed_params(spark, mid_dir).collect()
    assert sorted(a) == sorted(b)
    assert all(0 <= r.probability <= 1 and r.prediction == (1 if r.probability > 0.5 else 0) for r in a)


def test_separable_label_is_learned(spark):
    rows = [(i, i % 2, 1 + (i % 2) * 2, "male" if i % 2 else "female", 30.0, 10.0, "S", 1, 1, "Mr")
            for i in range(200)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Sex string, Age double, "
                                     "Fare double, Embarked string, FamilySize int, IsAlone int, Title string")
    model = training.build_pipeline(10, 3).fit(training.fit_frame(df))
    out = predictions(model, df, ["Survived"])
    assert out.filter(F.col("Survived") != F.col("prediction")).count() == 0


def test_tuning_fails_without_labelled_rows(spark, small_dir):
    import pytest as _pytest

    from tabml.operators.prep import split_by_source, union_by_name
    from tabml.plans.preparation import processed_passengers, read_raw

    processed, _ = processed_passengers(spark, small_dir)
    unlabelled = split_by_source(processed, "train").withColumn("Survived", F.lit(None).cast("int"))
    train, test = read_raw(spark, small_dir)
    with _pytest.raises(ValueError):
        training.tune(unlabelled, training.fit_imputer(union_by_name(train, test)))


def test_importances_name_the_vocabulary(spark, mid_dir, trained):
    """One slot per category of all processed training rows, in the vocabulary's order."""
    from tabml.plans.encoding import category_vocabulary

    rows = category_vocabulary(spark, mid_dir).collect()
    expected = [f"{c}_{r.category}" for c in ("Sex", "Embarked", "Title")
                for r in sorted((r for r in rows if r.column_name == c), key=lambda r: r.category_index)]
    names = [r.feature_name for r in training.feature_importances(spark, mid_dir).orderBy("slot").collect()]
    assert names[5:] == expected


def test_a_changed_training_file_gives_a_new_model(spark, small_dir, tmp_path):
    from tabml.sources.tables import files_state, read_table

    data = str(tmp_path)
    train = read_table(spark, small_dir, "passenger_train").collect()
    schema = read_table(spark, small_dir, "passenger_train").schema
    read_table(spark, small_dir, "passenger_test").write.parquet(f"{data}/passenger_test.parquet")
    spark.createDataFrame(train, schema).write.parquet(f"{data}/passenger_train.parquet")
    first, state = training.train_passengers(spark, data), files_state(spark, data, "passenger_train")
    assert training.train_passengers(spark, data) is first
    spark.createDataFrame(train[: len(train) // 2], schema).write.mode("overwrite").parquet(
        f"{data}/passenger_train.parquet"
    )
    second = training.train_passengers(spark, data)
    assert files_state(spark, data, "passenger_train") != state and second.model_path != first.model_path
    assert second.report.first().holdout_rows < first.report.first().holdout_rows



def test_fold_scores_are_read_from_one_table(spark, monkeypatch):
    """The AUC job's plan and tasks don't multiply with the settings and folds."""
    n = F.col("id")
    rows = spark.range(150).select(
        *[(n % (3 + k)).cast("double").alias(c) for k, c in enumerate(PASSENGERS.numeric)],
        *[F.when(n % 2 == 0, "a").otherwise("b").alias(c) for c in PASSENGERS.categorical],
        (n % 3).cast("int").alias("fold"), (n % 5 < 2).cast("double").alias("label"),
    )
    given = []
    auc = training.auc_from_counts
    monkeypatch.setattr(training, "auc_from_counts", lambda counts, *args: given.append(counts) or auc(counts, *args))
    found = training.cross_validate(rows, {"numTrees": (1, 2), "maxDepth": (2,)}).collect()
    assert sorted((r.num_trees, r.max_depth, r.fold) for r in found) == [(t, 2, k) for t in (1, 2) for k in range(3)]
    assert given[0].inputFiles() and given[0].rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    per_fold = given[0].groupBy("num_trees", "fold").agg(F.sum(F.col("pos") + F.col("neg")).alias("n")).collect()
    assert len(per_fold) == 6 and all(r.n == 50 for r in per_fold)
