"""Disk that stored intermediate tables take."""

import time

from pyspark.sql import functions as F

from tabml.llm.storage import stored


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    until = time.time() + 5
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert {tuple(r) for r in table.collect()} == {(k, 100) for k in range(10)}
