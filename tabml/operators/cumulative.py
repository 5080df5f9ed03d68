"""Running sums over an ordered key, computed in parallel.

A running sum ordered by value within a group is usually written as a window
partitioned by the group, which puts every value of a large group into one
task.  Here the rows are range-partitioned by (group, value), so a large group
spans many partitions.  The window runs inside each partition, behind one
leading row per partition and group that carries the totals of the group's
earlier partitions.  No table is joined, so none is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import checkpoint_root

_PART = "_part"
_ROW = "_row"


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``<c>_cum`` and ``<c>_total`` for each of ``sum_cols``.

    ``<c>_cum`` sums ``c`` over the rows of the group with ``order_col`` up to this
    row's, ``<c>_total`` over the whole group.  ``df`` must hold one row per
    (group, ``order_col`` value), as after a ``groupBy``; ties are therefore
    grouped already.  Null groups count as one group.  The partitioned rows are
    checkpointed, so that every later step sees the same ranges.  ``partitions``
    is their number; by default it follows the session's shuffle settings.
    """
    groups, sums = list(group_cols), list(sum_cols)
    checkpoint_root(df.sparkSession)
    order = [*groups, order_col]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = ranged.withColumn(_PART, F.spark_partition_id()).checkpoint()

    keys = [_PART, *groups]
    totals = placed.groupBy(*keys).agg(*[F.sum(c).alias(f"_sum_{c}") for c in sums])
    group = Window.partitionBy(*groups)
    earlier = group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *keys,
        F.lit(0).alias(_ROW),
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums],
        *[F.sum(f"_sum_{c}").over(group).alias(f"{c}_total") for c in sums],
    )
    rows = placed.withColumn(_ROW, F.lit(1)).unionByName(carried, allowMissingColumns=True)
    inside = Window.partitionBy(*keys).orderBy(_ROW, order_col).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select(
        *df.columns,
        _ROW,
        *[(F.sum(c).over(inside) + F.first(f"_before_{c}").over(inside)).alias(f"{c}_cum") for c in sums],
        *[F.first(f"{c}_total").over(inside).alias(f"{c}_total") for c in sums],
    )
    return summed.filter(F.col(_ROW) == 1).drop(_ROW)
