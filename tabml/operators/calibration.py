"""Scores turned into chances that match the observed outcomes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.metrics import score_counts
from tabml.session import checkpoint_root


def calibrated_scores(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """One row per group and distinct score: rows, positives and the isotonic fit of the 0/1 label.

    The fit is the non-decreasing function of the score with the smallest
    squared error over the group's rows.  It is fitted to counts per score, once
    per group, so there should be few groups (model versions).  Spark pools
    neighbouring scores in parallel first; the steps that are left, which the
    driver holds, grow at most with the power 2/3 of the rows, since steps of
    different height need ever more rows.
    """
    checkpoint_root(df.sparkSession)
    counts = score_counts(df, [group], label, score).withColumn("rows", F.col("pos") + F.col("neg"))
    counts = counts.withColumn("_share", F.col("pos") / F.col("rows")).checkpoint()
    regression = IsotonicRegression(featuresCol=score, labelCol="_share", weightCol="rows", predictionCol="calibrated")

    def fitted(value: object) -> DataFrame:
        own = counts.filter(F.col(group) == F.lit(value))
        return regression.fit(own).transform(own)

    groups = [r[0] for r in counts.select(group).distinct().collect()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(fitted, groups))
    none = counts.limit(0).withColumn("calibrated", F.lit(0.0))
    return reduce(DataFrame.unionByName, parts or [none]).select(
        group, score, "rows", F.col("pos").alias("positives"), "calibrated"
    )
