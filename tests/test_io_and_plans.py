"""Stored tables round-trip, and physical plans stay on the JVM and partition their windows."""

import re

import pytest

from tabml.plans import drift_checks, evaluation, preparation, profiling, requests
from tabml.session import fresh_dir
from tabml.sources.schemas import PASSENGER_TEST
from tabml.sources.tables import read_csv, read_parts, read_table, write_table


def test_csv_round_trip_keeps_quotes_and_nulls(spark, small_dir):
    raw = read_table(spark, small_dir, "passenger_test")
    # A made-up name with doubled quotes and a comma, the case a backslash escape misreads.
    extra = spark.createDataFrame(
        [(999999, 3, 'Roe, Mr. "Al, Jr" Bo', "male", None, 0, 0, "T 1", 7.5, None, None)], PASSENGER_TEST
    )
    data = raw.unionByName(extra)
    path = write_table(data, fresh_dir(spark, small_dir, "t-csv"), fmt="csv")
    back = read_csv(spark, path, PASSENGER_TEST)
    assert sorted(back.collect()) == sorted(data.collect())
    assert sorted(read_parts(spark, path, PASSENGER_TEST).collect()) == sorted(data.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    preparation.preprocess_passengers,
    evaluation.roc_auc_by_model,
    evaluation.roc_auc_binned_by_model,
    drift_checks.detect_drift_columns,
    drift_checks.ks_drift_by_batch,
    requests.validate_request_records,
    requests.rejected_records_by_reason,
    profiling.input_fingerprint,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_have_no_python_and_partitioned_windows(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # The partition spec is the second bracketed list of a Window node.
            lists = re.findall(r"\[[^\[\]]*\]", line)
            assert len(lists) >= 2 and lists[1] != "[]", line
