"""Chi-square drift: p-values against the formula in plain floating point, the test against plain counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabml.operators.categories import category_drift, chi_square_pvalue
from tabml.plans import drift_checks

# Quantiles from printed tables of the distribution: degrees, statistic, chance to exceed it.
TABLE = [
    (1, 3.841458820694124, 0.05), (1, 6.634896601021213, 0.01), (2, 5.991464547107979, 0.05), (3, 7.814727903251179, 0.05),
    (10, 18.307038053275146, 0.05), (30, 50.89218131151707, 0.01), (100, 124.34211340400407, 0.05),
]


def plain_pvalue(x, k):
    y, a = x / 2, 0.5 if k % 2 else 0.0
    total = math.erfc(math.sqrt(y)) if k % 2 else 0.0
    while a < k / 2:
        total += math.exp(a * math.log(y) - y - math.lgamma(a + 1)) if y else float(a == 0)
        a += 1
    return total


def test_pvalues(spark):
    grid = [(k, x) for k in (1, 2, 3, 4, 9, 10, 51, 400, 5001) for x in (0.0, 1e-6, 0.3, 2.0, 17.0, 79.0, 81.0, 410.0, 5000.0, 1e5)]
    rows = spark.createDataFrame([(k, float(x)) for k, x in grid + [(k, x) for k, x, _ in TABLE]], "k long, x double")
    found = {(r.k, r.x): r.p for r in rows.withColumn("p", chi_square_pvalue(F.col("x"), F.col("k"))).collect()}
    for k, x in grid:
        assert found[k, x] == pytest.approx(plain_pvalue(x, k), abs=1e-10), (k, x)
    for k, x, p in TABLE:
        assert found[k, x] == pytest.approx(p, abs=1e-9)


def test_single_categories_and_empty_samples(spark):
    ref = spark.createDataFrame([("x", None, "u")] * 3 + [(None, None, "v")], "a string, b string, c string")
    cur = spark.createDataFrame([("x", "y", "w"), ("x", "y", "u ")], "a string, b string, c string")
    rows = {r.column_name: tuple(r)[1:] for r in category_drift(ref, cur, ["a", "b", "c"]).collect()}
    assert rows["a"] == (3, 2, 1, 0, 0.0, 1.0, False)
    assert rows["b"] == (0, 2, 1, 1, None, None, None)
    assert rows["c"][:5] == (4, 2, 4, 2, pytest.approx(6.0))
    empty = category_drift(ref.limit(0), cur.limit(0), ["a"]).collect()
    assert [tuple(r) for r in empty] == [("a", 0, 0, 0, 0, None, None, None)]


def test_job_equals_plain_counts(spark, small_dir):
    from tabml.plans.preparation import prepare_rows, read_raw
    from tabml.sources.tables import read_table

    samples = [prepare_rows(df, None).collect() for df in (read_raw(spark, small_dir)[0], read_table(spark, small_dir, "passenger_batches"))]
    found = drift_checks.categorical_drift_columns(spark, small_dir).collect()
    assert {r.column_name for r in found} == {"Sex", "Embarked", "Title"}
    for row in found:
        ref, cur = (Counter(r[row.column_name] for r in s if r[row.column_name] is not None) for s in samples)
        n, m = sum(ref.values()), sum(cur.values())
        statistic = 0.0
        for c in ref | cur:
            for count, size in ((ref[c], n), (cur[c], m)):
                expected = (ref[c] + cur[c]) * size / (n + m)
                statistic += (count - expected) ** 2 / expected
        assert (row.ref_n, row.cur_n, row.categories, row.new_categories) == (n, m, len(ref | cur), len(cur.keys() - ref.keys()))
        assert row.statistic == pytest.approx(statistic, rel=1e-9)
        assert row.p_value == pytest.approx(plain_pvalue(statistic, len(ref | cur) - 1), abs=1e-9)
        assert row.drift == (row.p_value < 0.05)
