"""Request-log jobs: reference SQL, and field validation on hand-made bodies."""

import datetime

import pytest

from tabml.operators.records import validate_records
from tabml.plans import requests as rq
from tabml.plans.reference_sql import reference_sql
from tabml.session import fresh_dir
from tabml.sources.schemas import SCORE_REQUESTS

from conftest import assert_same_rows


@pytest.mark.parametrize("name,job", [("distinct_requests", rq.distinct_requests),
                                      ("parse_request_records", rq.parse_request_records),
                                      ("validate_request_records", rq.validate_request_records),
                                      ("rejected_records_by_reason", rq.rejected_records_by_reason)])
def test_matches_reference_sql(spark, mid_dir, name, job):
    assert_same_rows(job(spark, mid_dir), reference_sql(name), mid_dir)


GOOD = ('{"Pclass": 3, "Sex": "male", "Age": 22.0, "SibSp": 1, "Parch": 0, "Fare": 7.25, '
        '"Embarked": "S", "FamilySize": 2, "IsAlone": 0, "Title": "Mr"}')


def _validate(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    return {(r.request_id, r.record_index): r for r in validate_records(df, ["request_id"]).collect()}


def test_valid_record_and_types(spark):
    r = _validate(spark, [GOOD])[(0, 0)]
    assert r.valid and r.errors == []
    assert (r.Pclass, r.Sex, r.Age, r.Fare, r.Title) == (3, "male", 22.0, 7.25, "Mr")


def test_field_rules(spark):
    # Made-up request bodies exercising each acceptance rule.
    bodies = [
        GOOD.replace('"Pclass": 3', '"Pclass": "3"'),          # digits as text: accepted
        GOOD.replace('"Pclass": 3', '"Pclass": 3.0'),          # zero fraction: accepted
        GOOD.replace('"Pclass": 3', '"Pclass": 1.5'),          # fractional integer: rejected
        GOOD.replace('"Age": 22.0', '"Age": "unknown"'),       # text that is no number: rejected
        GOOD.replace('"Sex": "male"', '"Sex": 1'),             # number for text: rejected
        GOOD.replace('"Title": "Mr"', '"Title": null'),        # JSON null: rejected
        GOOD.replace(', "IsAlone": 0', ''),                    # missing field: rejected
        GOOD.replace('"SibSp": 1', '"SibSp": 3000000000'),     # beyond 32 bits: rejected
        GOOD.replace('"Age": 22.0', '"Age": " 22"'),           # white space in text: rejected
        GOOD.replace('"Fare": 7.25', '"Fare": "7.25"'),        # decimal text: accepted
        GOOD.replace('"Parch": 0', '"Parch": true'),           # boolean: rejected
        GOOD.replace('{', '{"PassengerId": 5, "Name": "x", ', 1),  # extra keys ignored
        GOOD.replace('"IsAlone": 0', '"IsAlone": 0.0000001'),  # tiny fraction: rejected
    ]
    got = _validate(spark, bodies)
    errors = [got[(i, 0)].errors for i in range(len(bodies))]
    assert errors == [[], [], ["Pclass"], ["Age"], ["Sex"], ["Title"], ["IsAlone"], ["SibSp"], ["Age"], [],
                      ["Parch"], [], ["IsAlone"]]
    assert got[(0, 0)].Pclass == 3 and got[(1, 0)].Pclass == 3 and got[(9, 0)].Fare == 7.25


def test_bodies(spark):
    # Made-up bodies: a list with a non-object element, an empty list, broken JSON, a scalar.
    got = _validate(spark, [f"[{GOOD}, 5]", "  []  ", '{"Pclass": 3', '"text"'])
    assert got[(0, 0)].valid and not got[(0, 1)].valid and len(got[(0, 1)].errors) == 10
    assert not any(k[0] == 1 for k in got)
    assert got[(2, None)].errors == ["body"] and got[(3, None)].errors == ["body"]


def test_only_whole_json_values_are_bodies(spark):
    # Made-up bodies with text after the JSON value, and valid ones with white space around it.
    bad = [f"{GOOD} xyz", GOOD + GOOD, GOOD + "]", f"[{GOOD}] 5", f"{GOOD},{GOOD}", GOOD + ',"x"', "", None]
    got = _validate(spark, [*bad, f" \n{GOOD}\t ", f"[{GOOD}]\n"])
    assert all(got[(i, None)].errors == ["body"] for i in range(len(bad)))
    assert got[(len(bad), 0)].valid and got[(len(bad) + 1, 0)].valid


def test_exact_numbers(spark):
    # Made-up numbers at the edges of the rules, and a repeated key, whose last value counts.
    values = {'"3\\n"': None, "1e-19": None, "3.0000000000000000000001": None, "3e0": 3, "-0.0": 0, "3.": None,
              "2147483647": 2147483647, "2147483648": None, '"+3"': 3, '5, "Pclass": 2': 2}
    got = _validate(spark, [GOOD.replace('"Pclass": 3', f'"Pclass": {v}') for v in values])
    found = [next(r for (i, _), r in got.items() if i == n).Pclass for n in range(len(values))]
    assert found == list(values.values())
    big = _validate(spark, [GOOD.replace("7.25", v) for v in ("1e400", '"' + "9" * 400 + '"', "1e300")])
    assert [big[(i, 0)].errors for i in range(3)] == [["Fare"], ["Fare"], []]


def test_fields_are_taken_from_a_record_in_one_pass(spark):
    df = spark.createDataFrame([(0, GOOD)], "request_id long, body string").checkpoint()
    plan = validate_records(df, ["request_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(_record") == 1
    assert "schemaOfVariant(_record" not in plan


def test_request_delay_counts(spark, small_dir):
    from pyspark.sql import functions as F

    out = rq.request_delay_by_client(spark, small_dir)
    reqs = rq.distinct_requests(spark, small_dir)
    assert out.agg(F.sum("requests")).first()[0] == reqs.count()
    assert out.agg(F.sum("without_sent_at")).first()[0] == reqs.filter(F.col("sent_at").isNull()).count()
    late = reqs.filter(F.unix_micros("first_received_at") - F.unix_micros("sent_at") > 3600 * 1_000_000).count()
    assert out.agg(F.sum("late_requests")).first()[0] == late
    scan = next(line for line in out._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line)
    assert "body" not in scan.split("ReadSchema")[1]


def test_rejected_record_does_not_affect_others(spark, small_dir):
    from pyspark.sql import functions as F

    model = rq.production_model(spark, small_dir)
    other = GOOD.replace('"Pclass": 3', '"Pclass": 1').replace('"Sex": "male"', '"Sex": "female"')
    bad = GOOD.replace('"Age": 22.0', '"Age": "unknown"')  # made up for the test: an unusable Age
    bodies = [f"[{GOOD}, {bad}, {other}]", GOOD, other, "[]", "not json"]
    reqs = spark.createDataFrame(
        [(i, "c", "/predict_batch", b) for i, b in enumerate(bodies)],
        "request_id long, client_id string, endpoint string, body string",
    ).withColumn("first_received_at", F.current_timestamp())
    records = rq.request_records(reqs)
    got = {r.request_id: r for r in rq.answers(reqs, records, rq.score_records(model, records)).collect()}
    assert got[0].predictions[1] is None and got[0].rejected == 1 and got[0].n_records == 3
    assert got[0].predictions[0] == got[1].predictions[0]
    assert got[0].predictions[2] == got[2].predictions[0]
    assert got[3].predictions == [] and got[3].n_records == 0 and got[3].rejected == 0
    assert got[4].predictions is None and got[4].n_records is None and got[4].rejected is None


def test_repeated_keys_are_valid_json_in_a_new_session(spark, small_dir):
    """The first query of a session already accepts an object that repeats a key."""
    fresh = spark.newSession()
    out = fresh_dir(spark, small_dir, "t-requests")
    body = '{"Age": 1, "Age": 2}'  # made up for the test
    row = (1, "c", "/predict", None, datetime.datetime(2026, 1, 1), body)
    fresh.createDataFrame([row], SCORE_REQUESTS).write.parquet(f"{out}/score_requests.parquet")
    assert [tuple(r) for r in rq.parse_request_records(fresh, out).collect()] == [(1, "object", 1)]
