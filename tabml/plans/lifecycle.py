"""The whole lifecycle in order, skipping stages whose inputs did not change.

Stages: fingerprint inputs, prepare, train and register, check drift,
retrain on drift, promote the best registered version.  Each stage's input
fingerprint is compared with the one stored by the last run in the same
folder (kept per input folder across applications); an unchanged input
skips the stage.  The result has one row per
stage with what happened.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.metrics import roc_auc
from tabml.operators.prep import split_by_source
from tabml.operators.registry import ModelRegistry
from tabml.plans.drift_checks import age_drift
from tabml.plans.preparation import preprocess_passengers, processed_passengers, read_raw
from tabml.plans.profiling import input_fingerprint
from tabml.plans.retraining import combined_history, retrain
from tabml.plans.training import predictions, train_passengers, with_holdout_split
from tabml.session import shared_workspace
from tabml.sources.tables import read_table, write_table

STAGE_SCHEMA = "stage string, status string, detail string, seconds double"


def _stored_fingerprints(spark: SparkSession, path: str) -> dict[str, str]:
    try:
        return {r.table_name: r.content_hash for r in spark.read.parquet(path).collect()}
    except AnalysisException:
        return {}


def promote_best(spark: SparkSession, data_dir: str, registry: ModelRegistry) -> tuple[int, float]:
    """Score every registered version on the fixed holdout and put the best one into production."""
    processed, _ = processed_passengers(spark, data_dir)
    holdout = with_holdout_split(split_by_source(processed, "train"), "PassengerId").filter(
        "split_name = 'holdout'"
    )
    scored = None
    for r in registry.versions().select("model_version").collect():
        part = predictions(registry.load(r.model_version), holdout, ["Survived"]).withColumn(
            "model_version", F.lit(r.model_version)
        )
        scored = part if scored is None else scored.unionByName(part)
    auc = roc_auc(scored, ["model_version"], "Survived", "probability")
    best = auc.orderBy(F.col("auc").desc_nulls_last(), F.col("model_version").desc()).first()
    registry.promote(best.model_version)
    return int(best.model_version), float(best.auc)


def full_lifecycle_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run prepare, train, drift check, retrain and promote in order; one row per stage."""
    rows = []
    state = shared_workspace(spark, data_dir, "lifecycle")
    registry = ModelRegistry(spark, state)

    def timed(stage, fn):
        t0 = time.time()
        status, detail = fn()
        rows.append((stage, status, detail, round(time.time() - t0, 3)))

    before = _stored_fingerprints(spark, f"{state}/fingerprints")
    prints = input_fingerprint(spark, data_dir)
    now = {r.table_name: r.content_hash for r in prints.collect()}
    changed = {t for t in now if before.get(t) != now[t]}
    rows.append(("fingerprint", "ran", f"changed: {','.join(sorted(changed)) or 'none'}", 0.0))

    raw_changed = bool(changed & {"passenger_train", "passenger_test"})

    def prepare():
        if not raw_changed:
            return "skipped", "raw files unchanged"
        n = preprocess_passengers(spark, data_dir).count()
        return "ran", f"{n} processed rows"

    def train():
        if not raw_changed:
            return "skipped", "raw files unchanged"
        trained = train_passengers(spark, data_dir)
        auc = trained.report.first().auc
        version = registry.register(
            trained.tuned.model,
            {"num_trees": trained.tuned.num_trees, "max_depth": trained.tuned.max_depth, "auc": auc},
        )
        return "ran", f"version {version}, holdout auc {auc:.4f}"

    drift_flag = {"value": False}

    def drift():
        if not (changed & {"passenger_train", "passenger_batches"}):
            return "skipped", "training file and batches unchanged"
        train_raw, _ = read_raw(spark, data_dir)
        res = age_drift(train_raw, read_table(spark, data_dir, "passenger_batches")).first()
        drift_flag["value"] = bool(res.drift)
        return "ran", f"Age statistic {res.statistic}, p {res.p_value}, drift {res.drift}"

    def retrain_stage():
        if not drift_flag["value"]:
            return "skipped", "no drift"
        result = retrain(spark, data_dir, combined_history(spark, data_dir), registry=registry)
        return "ran", f"version {result.version}, {result.batch_labelled_rows} labelled rows from batches"

    def promote():
        if not (raw_changed or drift_flag["value"]):
            return "skipped", "no new version"
        version, auc = promote_best(spark, data_dir, registry)
        return "ran", f"production version {version}, holdout auc {auc:.4f}"

    timed("prepare", prepare)
    timed("train", train)
    timed("drift", drift)
    timed("retrain", retrain_stage)
    timed("promote", promote)
    # What was compared above, not what the tables hold by now.
    write_table(spark.createDataFrame(list(now.items()), "table_name string, content_hash string"),
                f"{state}/fingerprints")
    result = spark.createDataFrame(rows, STAGE_SCHEMA)
    write_table(result.withColumn("run_at", F.current_timestamp()), f"{state}/runs", mode="append")
    return result
