"""Scoring passengers with the saved tuned model.

The model is loaded from where training saved it, once per job.  Raw rows
are prepared with the training row rules; missing Age and Fare are left
for the model's own imputer, which carries the means of the raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.operators.prep import split_by_source
from tabml.plans.preparation import prepare_rows, processed_passengers, read_raw
from tabml.plans.training import load_model, predictions, train_passengers
from tabml.session import workspace
from tabml.sources.tables import write_table


def score_processed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed unlabelled rows scored by the saved tuned model, loaded from disk."""
    model = load_model(train_passengers(spark, data_dir).model_path)
    processed, _ = processed_passengers(spark, data_dir)
    return predictions(model, split_by_source(processed, "test"), ["PassengerId"])


def score_raw(model, raw: DataFrame) -> DataFrame:
    """Raw rows prepared with the training rules (no mean fill: the model imputes) and scored."""
    return predictions(model, prepare_rows(raw, means=None), raw.columns)


def score_raw_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw unlabelled rows scored by the tuned model; predictions are written next to the raw rows."""
    model = load_model(train_passengers(spark, data_dir).model_path)
    _, test = read_raw(spark, data_dir)
    scored = score_raw(model, test)
    path = write_table(scored, workspace(spark, data_dir, "scores", "raw_passengers"))
    return spark.read.parquet(path).select("PassengerId", "probability", "prediction")
