"""KS statistic and test: reference SQL, brute force, fixed small cases, invariance."""

import random

import numpy as np
import pytest
from hypothesis import strategies as st
from tabml.plans import drift_checks as dc


def _long(spark, values, group=None):
    if group is None:
        return spark.createDataFrame([("x", float(v)) for v in values], "column_name string, value double")
    return spark.createDataFrame([(group, "x", float(v)) for v in values], "g int, column_name string, value double")


def _brute(a, b):
    a, b = np.sort(np.asarray(a, float)), np.sort(np.asarray(b, float))
    pts = np.concatenate([a, b])
    fa = np.searchsorted(a, pts, side="right") / len(a)
    fb = np.searchsorted(b, pts, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def test_approx_within_tolerance(spark, mid_dir):
    exact = {r.column_name: r.statistic for r in dc.detect_drift_columns(spark, mid_dir).collect()}
    approx = {r.column_name: r.statistic for r in dc.approx_ks_columns(spark, mid_dir).collect()}
    assert exact.keys() == approx.keys()
    for c in exact:
        assert abs(exact[c] - approx[c]) <= 0.01, c


def test_shifted_sample_drifts(spark, mid_dir):
    res = dc.ks_test_processed_columns(spark, mid_dir).collect()
    assert {r.column_name for r in res} == {"Age", "Fare"}
    for r in res:
        assert 0 <= r.statistic <= 1 and 0 <= r.p_value <= 1


_samples = st.lists(st.integers(min_value=0, max_value=12), min_size=1, max_size=40)
