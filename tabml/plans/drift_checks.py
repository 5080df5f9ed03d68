"""Drift checks between the training file and later data, on Spark.

Numeric columns use the exact two-sample KS test of ``tabml.operators.drift``
(``approx_ks_columns`` its estimate from sketches), text columns the chi-square
test of ``tabml.operators.categories``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.categories import category_drift
from tabml.operators.drift import COLUMN, approx_ks, column_list, ks_tests, long_values
from tabml.operators.prep import split_by_source
from tabml.plans.preparation import prepare_rows, processed_passengers, read_raw
from tabml.sources.tables import read_table
from tabml.spec import PASSENGERS

RAW_NUMERIC = ["Age", "Fare", "SibSp", "Parch", "Pclass"]
FILLED = ["Age", "Fare"]
OUT = ["column_name", "ref_n", "cur_n", "statistic", "p_value"]


def ks_statistic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS statistic per raw numeric column between the labelled and unlabelled files."""
    train, test = read_raw(spark, data_dir)
    res = ks_tests(long_values(train, RAW_NUMERIC), long_values(test, RAW_NUMERIC),
                   column_list(spark, RAW_NUMERIC), alpha=None)
    return res.select("column_name", "ref_n", "cur_n", "statistic")


def ks_test_processed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS test of the mean-filled Age and Fare between processed training and unlabelled rows."""
    processed, _ = processed_passengers(spark, data_dir)
    ref = long_values(split_by_source(processed, "train"), FILLED)
    cur = long_values(split_by_source(processed, "test"), FILLED)
    return ks_tests(ref, cur, column_list(spark, FILLED), alpha=None).select(*OUT)


def detect_drift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift flag per raw numeric column of all arrived batches against the training file."""
    train, _ = read_raw(spark, data_dir)
    batches = read_table(spark, data_dir, "passenger_batches")
    res = ks_tests(long_values(train, RAW_NUMERIC), long_values(batches, RAW_NUMERIC),
                   column_list(spark, RAW_NUMERIC))
    return res.select(*OUT, "drift")


def ks_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of Age and Fare in every arrived batch separately against the training file."""
    train, _ = read_raw(spark, data_dir)
    batches = read_table(spark, data_dir, "passenger_batches")
    expected = batches.select("batch_id").distinct().crossJoin(F.broadcast(column_list(spark, FILLED)))
    res = ks_tests(long_values(train, FILLED), long_values(batches, FILLED, keep=["batch_id"]),
                   expected, group_cols=["batch_id"])
    return res.select("batch_id", *OUT, "drift")


def approx_ks_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated KS distance per raw numeric column from quantile summaries of each table."""
    train, _ = read_raw(spark, data_dir)
    batches = read_table(spark, data_dir, "passenger_batches")
    return approx_ks(train, batches, RAW_NUMERIC).select(*OUT)


def categorical_drift_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift flag per text input of the model, of all arrived batches against the training file."""
    train, _ = read_raw(spark, data_dir)
    batches = read_table(spark, data_dir, "passenger_batches")
    return category_drift(prepare_rows(train, None), prepare_rows(batches, None), PASSENGERS.categorical)


def age_drift(train: DataFrame, incoming: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row: the KS drift test of Age between the training rows and the incoming rows."""
    spark = train.sparkSession
    res = ks_tests(long_values(train, ["Age"]), long_values(incoming, ["Age"]),
                   column_list(spark, ["Age"]), alpha=alpha)
    return res.select(*OUT, "drift").withColumn(COLUMN, F.lit("Age"))
