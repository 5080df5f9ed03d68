"""Evaluation jobs against reference SQL, and metric edge cases on hand-made rows."""

import random
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabml.operators.calibration import calibrated_scores
from tabml.operators.cumulative import running_sums
from tabml.operators.metrics import auc_gains, confusion_counts, roc_auc, roc_auc_binned, with_class_metrics
from tabml.plans import evaluation as ev

JOBS = {
    "calibrate_scores_by_model": ev.calibrate_scores_by_model,
    "auc_gain_over_production": ev.auc_gain_over_production,
    "holdout_quality_by_segment": ev.holdout_quality_by_segment,
    "confusion_matrix_by_model": ev.confusion_matrix_by_model,
    "classification_metrics_by_model": ev.classification_metrics_by_model,
    "roc_auc_by_model": ev.roc_auc_by_model,
    "roc_auc_binned_by_model": ev.roc_auc_binned_by_model,
    "model_version_report": ev.model_version_report,
    "promote_champion": ev.promote_champion,
    "score_separation_by_model": ev.score_separation_by_model,
}


def test_auc_example(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int").selectExpr(
        "1 AS g", "s", "y"
    )
    assert roc_auc(df, ["g"], "y", "s").first().auc == pytest.approx(0.875)


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return total / (len(pos) * len(neg))


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_auc_equals_brute_force_at_any_range_count(spark, partitions):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), rng.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "s double, y int").repartition(5).selectExpr("0 AS g", "s", "y")
    got = roc_auc(df, ["g"], "y", "s", partitions=partitions).first().auc
    assert got == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_binned_auc_close_to_exact_with_many_scores(spark):
    rng = random.Random(3)
    pairs = [(rng.random() + 0.3 * y, y) for y in (rng.randint(0, 1) for _ in range(5000))]
    df = spark.createDataFrame(pairs, "s double, y int").selectExpr("0 AS g", "s", "y")
    exact = roc_auc(df, ["g"], "y", "s").first().auc
    binned = roc_auc_binned(df, ["g"], "y", "s", bins=1000).first().auc
    assert abs(exact - binned) <= 0.005


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(0.2, 1), (0.9, 1)], "s double, y int").selectExpr("0 AS g", "s", "y")
    assert roc_auc(df, ["g"], "y", "s").first().auc is None


@pytest.mark.parametrize(
    "tp,fp,fn,tn,acc,prec,rec,f1",
    [
        (49, 5, 18, 73, 0.841379, 0.907407, 0.731343, 0.809917),
        (51, 7, 16, 71, 0.841379, 0.879310, 0.761194, 0.816000),
        (48, 6, 19, 72, 0.827586, 0.888889, 0.716418, 0.793388),
    ],
)
def test_recorded_metric_values(spark, tp, fp, fn, tn, acc, prec, rec, f1):
    rows = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    df = spark.createDataFrame(rows, "y int, p int").selectExpr("0 AS g", "y", "p")
    m = with_class_metrics(confusion_counts(df, ["g"], "y", "p")).first()
    assert (round(m.accuracy, 6), round(m.class1_precision, 6), round(m.class1_recall, 6),
            round(m.class1_f1, 6)) == (acc, prec, rec, f1)


def test_no_predicted_positive_gives_zero_metrics(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, 0)], "y int, p int").selectExpr("0 AS g", "y", "p")
    m = with_class_metrics(confusion_counts(df, ["g"], "y", "p")).first()
    assert (m.class1_precision, m.class1_recall, m.class1_f1) == (0.0, 0.0, 0.0)


def test_score_separation_equals_brute_force(spark):
    from tabml.operators.metrics import score_separation

    rng = random.Random(9)
    pairs = [(round(rng.random() * 0.7 + 0.3 * y, 2), y) for y in (rng.randint(0, 1) for _ in range(600))]
    df = spark.createDataFrame(pairs, "s double, y int").repartition(4).selectExpr("0 AS g", "s", "y")
    row = score_separation(df, ["g"], "y", "s", partitions=5).first()
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    best, where = -1.0, None
    for t in sorted({s for s, _ in pairs}):
        gap = abs(sum(v <= t for v in neg) / len(neg) - sum(v <= t for v in pos) / len(pos))
        if gap > best + 1e-15:
            best, where = gap, t
    assert row.ks_statistic == pytest.approx(best, abs=1e-12)
    assert row.threshold == pytest.approx(where)


def test_running_sums_without_groups(spark):
    df = spark.createDataFrame([(float(v), 1) for v in range(50)], "v double, n long")
    for partitions in (4, None):
        rows = running_sums(df, [], "v", ["n"], partitions).collect()
        assert sorted((r.v, r.n_cum) for r in rows) == [(float(v), v + 1) for v in range(50)]
        assert rows[0].__fields__ == ["v", "n", "n_cum", "n_total"]


def test_running_sums_spread_a_large_group(spark):
    """No shuffle of the per-value rows is keyed by the group alone, and null groups count."""
    rows = [("hot", v, 1) for v in range(400)] + [(None, 3, 5), (None, 1, 2)]
    df = running_sums(spark.createDataFrame(rows, "g string, v int, n long"), ["g"], "v", ["n"], partitions=8)
    found = {(r.g, r.v): (r.n_cum, r.n_total) for r in df.collect()}
    assert found == {("hot", v): (v + 1, 400) for v in range(400)} | {(None, 1): (2, 7), (None, 3): (7, 7)}
    plan = df._jdf.queryExecution().executedPlan().toString()
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning(g#" in line]
    below = [plan.splitlines()[plan.splitlines().index(line) + 1] for line in keyed]
    assert all("HashAggregate" in line for line in below)


def test_running_sums_gather_no_table_on_the_driver(spark, capsys):
    df = spark.createDataFrame([("a", v, 1) for v in range(20)], "g string, v int, n long")
    running_sums(df, ["g"], "v", ["n"], partitions=4).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Broadcast" not in plan and "Join" not in plan


_pairs = st.lists(st.tuples(st.integers(min_value=0, max_value=9), st.integers(min_value=0, max_value=1)),
                  min_size=2, max_size=50)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=_pairs, cut=st.sampled_from([1, 3]))
def test_auc_property_brute_force(spark, pairs, cut):
    rows = [(s / 10.0, y) for s, y in pairs]
    df = spark.createDataFrame(rows, "s double, y int").selectExpr("0 AS g", "s", "y")
    got = roc_auc(df, ["g"], "y", "s", partitions=cut).first().auc
    labels = {y for _, y in rows}
    if labels != {0, 1}:
        assert got is None
    else:
        assert got == pytest.approx(_brute_auc(rows), abs=1e-12)


def test_calibrated_example_and_groups_apart(spark):
    rows = [(1, 0.1, 0), (1, 0.2, 1), (1, 0.3, 0), (1, 0.9, 1), (2, 0.5, 1), (2, 0.1, 1)]
    df = spark.createDataFrame(rows, "g int, s double, y int")
    found = {(r.g, r.s): (r.rows, r.positives, r.calibrated) for r in calibrated_scores(df, "g", "y", "s").collect()}
    assert found == {
        (1, 0.1): (1, 0, 0.0), (1, 0.2): (1, 1, 0.5), (1, 0.3): (1, 0, 0.5), (1, 0.9): (1, 1, 1.0),
        (2, 0.1): (1, 1, 1.0), (2, 0.5): (1, 1, 1.0),
    }
    assert calibrated_scores(df.limit(0), "g", "y", "s").collect() == []


def test_calibration_keeps_sums_and_ignores_the_scale_of_scores(spark):
    rng = random.Random(4)
    rows = [(s, int(rng.random() < s * s)) for s in (round(rng.random(), 3) for _ in range(3000))]
    df = spark.createDataFrame(rows, "s double, y int").selectExpr("1 AS g", "s", "y")
    found = sorted((r.s, r.rows, r.positives, r.calibrated) for r in calibrated_scores(df, "g", "y", "s").collect())
    fit = [r[3] for r in found]
    assert fit == sorted(fit) and 0 <= fit[0] and fit[-1] <= 1
    assert sum(r[1] * r[3] for r in found) == pytest.approx(sum(r[2] for r in found))
    cubed = calibrated_scores(df.selectExpr("g", "s * s * s - 5 AS s", "y"), "g", "y", "s").orderBy("s").collect()
    assert [r.calibrated for r in cubed] == pytest.approx(fit)


@pytest.mark.parametrize("partitions", [1, 5])
def test_auc_gains_equal_brute_force(spark, partitions):
    rng = random.Random(5)
    rows = [(y, round(rng.random() + 0.4 * y, 1), round(rng.random() + 0.2 * y, 1)) for y in (rng.randint(0, 1) for _ in range(200))]
    # The second group scores like its base, the third has one positive only.
    rows = [("a", *r) for r in rows] + [("b", y, s, s) for y, s, _ in rows] + [("c", 1, 0.5, 0.1), ("c", 0, 0.2, 0.2), ("c", 0, 0.1, 0.2)]
    df = spark.createDataFrame(rows, "g string, y int, own double, base double")
    found = {r.g: r for r in auc_gains(df, ["g"], "y", "own", "base", partitions).collect()}

    def places(column, y):
        own, others = ([r[column] for r in rows if r[0] == "a" and r[1] == c] for c in (y, 1 - y))
        sign = 1 if y else -1
        return [sum(((s - o) * sign > 0) + 0.5 * (s == o) for o in others) / len(others) for s in own]

    changes = [[a - b for a, b in zip(places(2, y), places(3, y))] for y in (1, 0)]
    error = sum(statistics.variance(c) / len(c) for c in changes) ** 0.5
    assert found["a"].rows == 200
    assert found["a"].gain == pytest.approx(statistics.mean(changes[0]))
    assert found["a"].standard_error == pytest.approx(error)
    assert tuple(found["b"]) == ("b", 200, 0.0, 0.0)
    assert tuple(found["c"]) == ("c", 3, None, None)


def test_gain_without_a_production_version_or_common_passengers(spark, tmp_path):
    scores = [(1, 1, 1, 0.5), (1, 2, 0, 0.4), (2, 3, 1, 0.5)]
    spark.createDataFrame(scores, "model_version int, PassengerId long, Survived int, probability double").write.parquet(
        f"{tmp_path}/holdout_scores.parquet"
    )
    for stage, expected in (("None", []), ("Production", [(2, 0, None, None, None, None, None)])):
        registry = spark.createDataFrame([(1, stage)], "model_version int, stage string")
        registry.write.mode("overwrite").parquet(f"{tmp_path}/model_versions.parquet")
        assert [tuple(r) for r in ev.auc_gain_over_production(spark, str(tmp_path)).collect()] == expected
