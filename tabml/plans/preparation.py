"""Preparation of raw passenger tables into model-ready rows.

``prepare_rows`` holds the row rules (derived family features, title, port
default, mean fill).  ``preprocess`` is the whole first stage: tag and stack
the labelled and unlabelled files, derive features, fill gaps with means
taken over both files together, and split again.  The table-level functions
of ``(spark, data_dir)`` read the stored tables and run one step each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import (
    client_title,
    extract_title,
    fill_sentinel,
    group_size,
    indicator,
)
from tabml.operators.prep import (
    column_means,
    drop_columns,
    fill_constants,
    head,
    impute_with,
    split_by_source,
    tag_source,
    union_by_name,
)
from tabml.session import fresh_dir, workspace
from tabml.sources.schemas import PASSENGER_TEST, PASSENGER_TRAIN
from tabml.sources.tables import read_csv, read_table, write_table
from tabml.spec import PASSENGERS, PROCESSED_COLUMNS, FeatureSpec

PROCESSED_SCHEMA_COLUMNS = ("source",) + PROCESSED_COLUMNS


def derive_features(df: DataFrame) -> DataFrame:
    """FamilySize, IsAlone and Title (NULL when the name has no title) from the raw columns."""
    family = group_size("SibSp", "Parch")
    return df.withColumns(
        {
            "FamilySize": family,
            "IsAlone": indicator(family == 1),
            "Title": F.nullif(extract_title("Name"), F.lit("")),
        }
    )


def prepare_rows(df: DataFrame, means: Mapping[str, float | None] | None,
                 spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """Apply the training row rules: derived features, constant fills and, given means, mean fills."""
    out = fill_constants(derive_features(df), spec.constants)
    if means is not None:
        out = impute_with(out, means)
    return out


def mean_values(train: DataFrame, test: DataFrame, spec: FeatureSpec = PASSENGERS) -> dict[str, float | None]:
    """Means of the imputed columns over both files, as scalars (one aggregate job)."""
    stacked = union_by_name(train.select(*spec.impute_mean), test.select(*spec.impute_mean))
    row = column_means(stacked, spec.impute_mean).first()
    return {c: row[f"{c.lower()}_mean"] for c in spec.impute_mean}


def preprocess(train: DataFrame, test: DataFrame, spec: FeatureSpec = PASSENGERS,
               means: Mapping[str, float | None] | None = None) -> tuple[DataFrame, dict]:
    """Raw labelled and unlabelled rows to one processed table tagged by ``source``.

    Means are taken over both files together before any split, so the
    unlabelled rows are filled with the same values as the labelled ones.
    """
    if means is None:
        means = mean_values(train, test, spec)
    stacked = union_by_name(tag_source(train, "train"), tag_source(test, "test"))
    prepared = drop_columns(prepare_rows(stacked, means, spec), spec.dropped)
    return prepared.select(*PROCESSED_SCHEMA_COLUMNS), dict(means)


def write_processed(processed: DataFrame, out_dir: str, spec: FeatureSpec = PASSENGERS,
                    fmt: str = "parquet") -> tuple[str, str]:
    """Write the processed training table (with the label) and test table (without it), overwriting."""
    train_path = write_table(split_by_source(processed, "train"), f"{out_dir}/train_processed", fmt)
    test_path = write_table(split_by_source(processed, "test", drop=[spec.label]), f"{out_dir}/test_processed", fmt)
    return train_path, test_path


def read_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "passenger_train"), read_table(spark, data_dir, "passenger_test")


def processed_passengers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """The processed table of both raw files (lazy) and the fill means."""
    train, test = read_raw(spark, data_dir)
    return preprocess(train, test)


# ---------------------------------------------------------------- table jobs


def preprocess_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare both raw files, write the processed train and test tables, return both tagged."""
    processed, _ = processed_passengers(spark, data_dir)
    out_dir = workspace(spark, data_dir, "processed")
    train_path, test_path = write_processed(processed, out_dir)
    train_back = tag_source(spark.read.parquet(train_path), "train")
    test_back = tag_source(spark.read.parquet(test_path), "test")
    return union_by_name(train_back, test_back).select(*PROCESSED_SCHEMA_COLUMNS)


def preprocess_csv(spark: SparkSession, train_dir: str, test_dir: str, out_dir: str) -> DataFrame:
    """Prepare raw CSV files into CSV files: the first stage for data that arrives and leaves as text.

    Writes ``train_processed`` and ``test_processed`` (without the label) under
    ``out_dir``, replacing earlier ones, and returns both as read back, tagged.
    """
    train, test = read_csv(spark, train_dir, PASSENGER_TRAIN), read_csv(spark, test_dir, PASSENGER_TEST)
    processed, _ = preprocess(train, test)
    back = []
    for path, source in zip(write_processed(processed, out_dir, fmt="csv"), ("train", "test")):
        columns = [c for c in PROCESSED_COLUMNS if source == "train" or c != PASSENGERS.label]
        back.append(tag_source(read_csv(spark, path, processed.select(*columns).schema), source))
    return union_by_name(*back).select(*PROCESSED_SCHEMA_COLUMNS)


def preprocess_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``preprocess_passengers`` by way of CSV: exact copies of the raw files in, processed files out."""
    out = fresh_dir(spark, data_dir, "csv")
    train, test = read_raw(spark, data_dir)
    raw = [write_table(df, f"{out}/raw_{name}", fmt="csv") for name, df in (("train", train), ("test", test))]
    return preprocess_csv(spark, *raw, workspace(spark, data_dir, "csv"))


def tag_and_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw files stacked by column name with their origin; nothing changed or dropped."""
    train, test = read_raw(spark, data_dir)
    stacked = union_by_name(tag_source(train, "train"), tag_source(test, "test"))
    return stacked.select("source", *PASSENGER_TRAIN.fieldNames())


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of every raw row by the training rule ('' when the name has none)."""
    train, test = read_raw(spark, data_dir)
    stacked = union_by_name(tag_source(train, "train"), tag_source(test, "test"))
    return stacked.select("source", "PassengerId", extract_title("Name").alias("Title"))


def extract_titles_scoring_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of every unlabelled row by the scoring client's rule, flagged where the rules disagree."""
    _, test = read_raw(spark, data_dir)
    title = client_title("Name")
    training = extract_title("Name")
    return test.select(
        "PassengerId",
        title.alias("Title"),
        F.coalesce(title != training, F.lit(True)).alias("differs"),
    )


def fill_cabin_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabin of every raw row with NULL replaced by 'Unknown'."""
    train, test = read_raw(spark, data_dir)
    stacked = union_by_name(tag_source(train, "train"), tag_source(test, "test"))
    return stacked.select("source", "PassengerId", fill_sentinel("Cabin").alias("Cabin"))


def column_means_of_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and Fare means (and value counts) over both raw files, NULL and NaN skipped."""
    train, test = read_raw(spark, data_dir)
    stacked = union_by_name(train.select("Age", "Fare"), test.select("Age", "Fare"))
    return column_means(stacked, ["Age", "Fare"]).select("age_mean", "age_n", "fare_mean", "fare_n")


def derive_family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """FamilySize and IsAlone for every arrived batch row."""
    batches = read_table(spark, data_dir, "passenger_batches")
    family = group_size("SibSp", "Parch")
    return batches.select(
        "batch_id", "PassengerId", family.alias("FamilySize"), indicator(family == 1).alias("IsAlone")
    )


def prepare_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled raw rows as ten-field scoring records, prepared with the training rules and means."""
    train, test = read_raw(spark, data_dir)
    means = mean_values(train, test)
    prepared = prepare_rows(test, means)
    return prepared.select(
        "PassengerId", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
        "FamilySize", "IsAlone", "Title",
    )


def head_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten unlabelled raw rows with the smallest passenger key."""
    _, test = read_raw(spark, data_dir)
    return head(test, 10, "PassengerId")


def prepared_batches(spark: SparkSession, data_dir: str, means: Mapping[str, float | None]) -> DataFrame:
    """Arrived batch rows prepared with the training rules and the given means."""
    batches = read_table(spark, data_dir, "passenger_batches")
    return drop_columns(prepare_rows(batches, means), PASSENGERS.dropped)


APPENDED_COLUMNS = ("batch_id",) + PROCESSED_COLUMNS


def append_batches_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed training rows followed by prepared batch rows, matched by column name."""
    processed, means = processed_passengers(spark, data_dir)
    history = split_by_source(processed, "train")
    incoming = prepared_batches(spark, data_dir, means)
    return union_by_name(history, incoming).select(*APPENDED_COLUMNS)
