"""Cutting lineage: intermediate tables kept in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tabml.session import checkpoint_root

#: Has Spark delete the shuffle files of a query when it ends, not when the driver next collects garbage.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the session's shared checkpoint folder.

    Later reads take the stored rows, also after executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As ``saved``, for larger tables: in columns, so that later reads take only what they need.

    The files stay in the shared checkpoint folder, in a new folder of each run.
    What was shuffled to compute them is deleted at once, so the steps of a job
    don't add up on disk.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tabml/corpus/{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(_DELETE_SHUFFLES)
    conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_DELETE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
