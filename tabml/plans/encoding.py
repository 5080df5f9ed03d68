"""Category vocabularies and encoded feature vectors of the processed passengers.

The vocabulary is one grouped count per (column, category) and a rank
within each column; it is small by nature (it is part of the model).  The
encoded vectors come from the fitted Spark ML indexer, encoder and
assembler, the same stages the model uses, so they match it exactly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.prep import split_by_source
from tabml.plans.preparation import processed_passengers
from tabml.plans.training import feature_stages
from tabml.spec import PASSENGERS, FeatureSpec


def vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Categories per column numbered by falling count, ties by text; width per column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols]))
        .alias("_kv")
    ).select("_kv.*").filter(F.col("category").isNotNull())
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("train_rows"))
    rank = Window.partitionBy("column_name").orderBy(F.col("train_rows").desc(), F.col("category").asc())
    every = Window.partitionBy("column_name")
    return counts.select(
        "column_name",
        "category",
        "train_rows",
        (F.row_number().over(rank) - 1).cast("int").alias("category_index"),
        F.count(F.lit(1)).over(every).cast("int").alias("width"),
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of Sex, Embarked and Title over the processed training rows."""
    processed, _ = processed_passengers(spark, data_dir)
    return vocabulary(split_by_source(processed, "train"), list(PASSENGERS.categorical))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the unlabelled rows that the training vocabulary lacks (NULL as one value)."""
    processed, _ = processed_passengers(spark, data_dir)
    cols = list(PASSENGERS.categorical)
    vocab = vocabulary(split_by_source(processed, "train"), cols).select("column_name", "category")
    test = split_by_source(processed, "test")
    long = test.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols]))
        .alias("_kv")
    ).select("_kv.*")
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("test_rows"))
    known = F.col("v.category").isNotNull()
    joined = counts.alias("t").join(
        vocab.alias("v"),
        (F.col("t.column_name") == F.col("v.column_name")) & (F.col("t.category") == F.col("v.category")),
        "left",
    )
    return joined.filter(~known).select("t.column_name", "t.category", "t.test_rows")


def fitted_encoder(train: DataFrame, spec: FeatureSpec = PASSENGERS):
    """The indexer, encoder and assembler fitted on the training rows."""
    return Pipeline(stages=feature_stages(spec)).fit(train)


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and indicator vector of Sex, Embarked and Title for every processed row."""
    processed, _ = processed_passengers(spark, data_dir)
    encoder = fitted_encoder(split_by_source(processed, "train"))
    encoded = encoder.transform(processed)
    spec = PASSENGERS
    parts = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(spec.index_col(c)).cast("int").alias("category_index"),
                vector_to_array(spec.vector_col(c)).alias("vector"),
            )
            for c in spec.categorical
        ]
    )
    return encoded.select("source", "PassengerId", F.inline(parts))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input vector of every processed row: five numbers, then three indicator blocks."""
    processed, _ = processed_passengers(spark, data_dir)
    encoder = fitted_encoder(split_by_source(processed, "train"))
    return encoder.transform(processed).select(
        "source", "PassengerId", vector_to_array("features").alias("features")
    )
