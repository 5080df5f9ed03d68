"""The registry and its production mark, the challenge of the current model, the replay of requests."""

import pytest

from tabml.operators.records import validate_records
from tabml.operators.registry import ModelRegistry
from tabml.plans import promotion as pr
from tabml.plans.preparation import read_raw
from tabml.plans.requests import distinct_requests, production_model, request_records
from tabml.plans.training import train_passengers
from tabml.session import fresh_dir
from tabml.sources.tables import read_table


@pytest.fixture(scope="module")
def registry(spark, small_dir):
    found = ModelRegistry(spark, fresh_dir(spark, small_dir, "t-registry"))
    pr.register_forests(spark, small_dir, found)
    return found


def test_moving_the_mark_changes_version_and_scores(spark, small_dir, registry):
    _, test = read_raw(spark, small_dir)
    with pytest.raises(ValueError):
        registry.load_production()
    with pytest.raises(ValueError):
        registry.promote(5)
    best = pr.promote_best(registry)
    aucs = {r.model_version: float(r.details["auc"]) for r in registry.versions().collect()}
    assert sorted(aucs) == [1, 2, 3, 4] and best == max(aucs, key=lambda v: (aucs[v], v))

    def scores():
        return {r.PassengerId: r for r in pr.score_with_production(registry, test).collect()}

    first, other = scores(), best % 4 + 1
    registry.promote(other)
    second = scores()
    assert {r.model_version for r in first.values()} == {best}
    assert {r.model_version for r in second.values()} == {other}
    assert any(first[p].probability != second[p].probability for p in first)
    registry.promote(best)
    assert scores() == first
    stages = {r.model_version: r.stage for r in registry.versions().collect()}
    assert stages == {v: "Production" if v == best else "Archived" if v == other else "None" for v in stages}


def test_registered_job_scores_every_passenger(spark, small_dir):
    out = pr.score_with_promoted_version(spark, small_dir)
    _, test = read_raw(spark, small_dir)
    assert out.columns == ["PassengerId", "model_version", "probability", "prediction"]
    assert out.count() == test.count() and out.select("model_version").distinct().count() == 1


def test_live_quality_by_month(spark, small_dir):
    labelled = read_table(spark, small_dir, "passenger_batches").filter("Survived IS NOT NULL").distinct()
    rows = pr.live_quality_by_month(spark, small_dir).collect()
    assert sum(r.labelled_rows for r in rows) == labelled.count()
    assert sum(r.positives for r in rows) == labelled.filter("Survived = 1").count()
    for r in rows:
        hits = r.class1_recall * r.positives
        assert r.class1_precision * r.predicted_positives == pytest.approx(hits)
        wrong = r.positives + r.predicted_positives - 2 * hits
        assert r.accuracy == pytest.approx(1 - wrong / r.labelled_rows)


def test_serving_skew(spark, small_dir):
    records = request_records(distinct_requests(spark, small_dir)).filter("valid")
    rows = pr.serving_skew_by_client(spark, small_dir).collect()
    assert sum(r.records for r in rows) == records.count() and sum(r.changed_answers for r in rows) > 0
    assert all(r.changed_answers <= r.skewed <= min(r.records, r.wrong_family + r.unknown_age) for r in rows)
    # Records corrected beforehand have nothing left to correct; huge counts are valid too.
    model, first = production_model(spark, small_dir), records.limit(1).drop("SibSp", "Parch", "FamilySize", "IsAlone", "Age")
    made = [("right", 0, 0, 1, 1, 30.0), ("alone", 0, 0, 1, 0, 30.0), ("age", 1, 0, 2, 0, 0.0), ("huge", 2**31 - 1, 5, 2, 0, 0.0)]
    fields = "client_id string, SibSp int, Parch int, FamilySize int, IsAlone int, Age double"
    made = spark.createDataFrame(made, fields).crossJoin(first.drop("client_id"))
    found = {r.client_id: tuple(r)[1:5] for r in pr.serving_skew(model, made, 29.5).collect()}
    assert found == {"right": (1, 0, 0, 0), "alone": (1, 1, 0, 1), "age": (1, 0, 1, 1), "huge": (1, 1, 1, 1)}


def test_records_are_checked_once_before_scoring(spark):
    """Scoring reads stored fields; it never parses a body or checks a field again."""
    log = spark.createDataFrame([(1, "[1]"), (2, "no JSON")], "request_id bigint, body string")
    records = validate_records(log, ["request_id"])
    valid = pr.stored_valid(records)
    assert valid.schema.names == records.schema.names and valid.isEmpty()
    assert valid.inputFiles() and not records.filter("valid").inputFiles()
