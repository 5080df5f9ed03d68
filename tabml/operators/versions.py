"""Every version of a record with its period of validity, from a log of deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def record_versions(deliveries: DataFrame, key: str, time: str, columns: Sequence[str]) -> DataFrame:
    """One row per version of each key's record: key, version (from 1), valid_from, valid_to and ``columns``.

    A delivery starts a version if any of ``columns`` differs from the delivery
    before it; NULL equals NULL, and NaN equals NaN.  Deliveries without a
    ``time`` come first.  Of different deliveries at one moment, the one with the
    largest hash counts, so the same rows always give the same versions.
    """
    record = F.struct(*columns)
    # Copies are reduced before the shuffle; what is left of a key is its history.
    moments = deliveries.groupBy(key, time).agg(F.max_by(record, F.xxhash64(key, *columns)).alias("_record"))
    history = Window.partitionBy(key).orderBy(F.asc_nulls_first(time))
    before = F.lag("_record").over(history)
    started = moments.withColumn("_new", ~F.col("_record").eqNullSafe(before)).filter("_new")
    return started.select(
        key,
        F.row_number().over(history).alias("version"),
        F.col(time).alias("valid_from"),
        F.lead(time).over(history).alias("valid_to"),
        "_record.*",
    )


def valid_at(moment: Column) -> Column:
    """Whether a version of ``record_versions`` was the current one at ``moment``."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return started & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
