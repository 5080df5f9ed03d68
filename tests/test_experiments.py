"""Refits without an input and with later labels."""

import pytest
from pyspark.sql import functions as F

from tabml.operators.metrics import roc_auc
from tabml.operators.prep import split_by_source
from tabml.plans import experiments as ex
from tabml.plans.preparation import processed_passengers
from tabml.plans.training import fit_forest_fixed_params, with_holdout_split
from tabml.sources.tables import read_table
from tabml.spec import PASSENGERS


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return with_holdout_split(split_by_source(processed_passengers(spark, small_dir)[0], "train"), PASSENGERS.key)


def test_ablation(spark, small_dir, labelled):
    rows = {r.left_out: r for r in ex.ablate_model_inputs(spark, small_dir).collect()}
    assert set(rows) == {"none", *PASSENGERS.features}
    whole = roc_auc(fit_forest_fixed_params(spark, small_dir), [], "Survived", "probability").first()
    full = rows["none"]
    assert full.auc == pytest.approx(whole.auc) and full.auc_loss == 0
    assert {r.holdout_rows for r in rows.values()} == {whole.positives + whole.negatives}
    assert all(rows[c].n_features == full.n_features - 1 for c in PASSENGERS.numeric)
    lost = sum(full.n_features - rows[c].n_features for c in PASSENGERS.categorical)
    assert lost == full.n_features - len(PASSENGERS.numeric)
    # Values of a column that is left out don't matter.
    changed = ex.ablated_inputs(labelled.withColumn("Fare", F.lit(1.0))).filter("left_out = 'Fare'").first()
    assert changed.auc == pytest.approx(rows["Fare"].auc)


def test_backtest(spark, small_dir):
    rows = ex.backtest_monthly_retraining(spark, small_dir).orderBy("arrival_month").collect()
    new = read_table(spark, small_dir, "passenger_batches").filter("Survived IS NOT NULL").distinct()
    month = F.date_trunc("month", "loaded_at").cast("date").alias("m")
    counts = [r["count"] for r in new.groupBy(month).count().orderBy("m").collect()]
    assert [r.new_fit_rows for r in rows] == [sum(counts[:n]) for n in range(len(counts))]
    assert rows[0].frozen_auc == rows[0].retrained_auc
    assert any(r.frozen_auc != r.retrained_auc for r in rows[1:])
    firsts = new.join(read_table(spark, small_dir, "passenger_train"), "PassengerId", "left_anti").select("PassengerId", month)
    first = firsts.groupBy("PassengerId").agg(F.min("m").alias("m"))
    assert sum(r.judged_rows for r in rows) == firsts.join(first, ["PassengerId", "m"]).count()


def test_later_labels_change_no_earlier_month(spark, labelled):
    arrived = labelled.limit(90).withColumn("PassengerId", -F.col("PassengerId")).withColumn(
        "arrival_month", F.add_months(F.lit("2026-01-01").cast("date"), (-F.col("PassengerId") % 3).cast("int"))
    ).checkpoint()
    rows = ex.backtest_retraining(labelled, arrived).orderBy("arrival_month").collect()
    early = ex.backtest_retraining(labelled, arrived.filter("arrival_month < '2026-03-01'")).orderBy("arrival_month")
    assert len(rows) == 3 and early.collect() == rows[:2]
    assert ex.backtest_retraining(labelled, arrived.limit(0)).collect() == []
