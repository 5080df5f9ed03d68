"""A keyed history table kept current by merging deliveries of new rows.

The table holds one current record per key, in buckets by a hash of the key.  A
merge writes the buckets that its rows touch anew, next to the old ones, together
with the delivery units it merged (a batch, or a stream's micro-batch).  One small
entry in the table of commits then switches to both at once.  So a stop at any
moment leaves the table as it was before the merge or after it, and merging a unit
again changes nothing.  The latest delivery time wins; rows read from the base files
count as delivered before every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.session import checkpoint_root
from tabml.sources.tables import read_or_empty, write_table

BUCKET = "_bucket"
SPLIT = "_split"
COMMITS = "commit int, buckets array<int>, committed_at timestamp"
UNITS = "unit string, batch_id bigint, rows bigint, commit int"
DELIVERY = [
    T.StructField("last_batch_id", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
]


class HistoryStore:
    """Current record per key under ``path``; a newer delivery replaces all fields of ``record``.

    ``buckets`` and ``splits`` (files per bucket, each written by its own task)
    should follow the size of the history; a few hundred MB per file is a good
    target.  They are fixed for a stored history.  One process at a time may merge.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, record: T.StructType, buckets: int = 64,
                 splits: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.record = record
        self.buckets = buckets
        self.splits = splits

    # ------------------------------------------------------------ what is stored

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/commits", COMMITS)

    def last_commit(self) -> int | None:
        """Number of the last merge, 0 after ``initialize``, None for a new store."""
        return self._commits().agg(F.max("commit")).first()[0]

    def merged_units(self) -> DataFrame:
        """Rows merged per delivery unit and batch."""
        units = read_or_empty(self.spark, f"{self.path}/units", UNITS)
        last = self.last_commit()
        return units.filter(F.col("commit") <= (-1 if last is None else last)).drop("commit")

    def _read(self, buckets: list[int] | None = None) -> DataFrame:
        """The records of some or all buckets, each from the last merge that touched it."""
        latest = self._commits().select("commit", F.explode("buckets").alias("bucket"))
        latest = latest.groupBy("bucket").agg(F.max("commit").alias("commit")).collect()
        paths = [f"{self._folder(r.commit)}/{BUCKET}={r.bucket}" for r in latest if buckets is None or r.bucket in buckets]
        schema = T.StructType(self.record.fields + DELIVERY)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        return self._read()

    def replaced_folders(self) -> list[str]:
        """Buckets that later merges have written anew; they can be deleted once no query reads them."""
        entries = self._commits().select("commit", F.explode("buckets").alias("bucket"))
        last = entries.groupBy("bucket").agg(F.max("commit").alias("last"))
        old = entries.join(last, "bucket").filter("commit < last").orderBy("commit", "bucket")
        return [f"{self._folder(r.commit)}/{BUCKET}={r.bucket}" for r in old.collect()]

    # ------------------------------------------------------------ writing

    def _folder(self, commit: int) -> str:
        return f"{self.path}/records/commit={commit}"

    def _current(self, rows: DataFrame) -> DataFrame:
        """One row per key: the record with the latest delivery (base rows count as earliest)."""
        names = self.record.fieldNames()
        # Equal delivery times are broken by a hash of the record, so the same inputs always keep the same row.
        order = F.struct(F.col("last_loaded_at").isNotNull(), "last_loaded_at", F.xxhash64(*names))
        winner = F.struct(*[c for c in names if c != self.key], "last_batch_id", "last_loaded_at")
        # Rows are dealt as they are written, so grouping by key needs no other shuffle.
        split = F.pmod(F.xxhash64(F.lit(1), self.key), F.lit(self.splits)).alias(SPLIT)
        dealt = rows.select("*", self._bucket(), split).repartition(BUCKET, SPLIT)
        latest = dealt.groupBy(BUCKET, SPLIT, self.key).agg(
            F.max_by(winner, order).alias("_w"), F.sum("deliveries").alias("deliveries")
        )
        return latest.select(BUCKET, self.key, "_w.*", "deliveries")

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def _write(self, rows: DataFrame, units: DataFrame, buckets: list[int]) -> None:
        """Write records and units of the next commit, then switch to them."""
        last = self.last_commit()
        commit = 0 if last is None else last + 1
        # Only a merge that was stopped before its switch can have left files here.
        write_table(self._current(rows), self._folder(commit), partition_by=[BUCKET])
        write_table(units, f"{self.path}/units/commit={commit}")
        self._switch(commit, buckets)

    def _switch(self, commit: int, buckets: list[int]) -> None:
        entry = self.spark.createDataFrame([(commit, buckets)], "commit int, buckets array<int>")
        write_table(entry.withColumn("committed_at", F.current_timestamp()), f"{self.path}/commits", mode="append")

    def _touched(self, rows: DataFrame) -> list[int]:
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def initialize(self, base: DataFrame) -> None:
        """Start the history from base rows (delivered before any batch); does nothing if it has been started."""
        if self.last_commit() is not None:
            return
        rows = base.select(
            *self.record.fieldNames(),
            F.lit(None).cast("bigint").alias("last_batch_id"),
            F.lit(None).cast("timestamp").alias("last_loaded_at"),
            F.lit(0).cast("bigint").alias("deliveries"),
        )
        none = self.spark.createDataFrame([], "unit string, batch_id bigint, rows bigint")
        self._write(rows, none, self._touched(rows))

    def merge(self, deliveries: DataFrame, unit: F.Column, batch_col: str = "batch_id",
              time_col: str = "loaded_at") -> int:
        """Merge delivered rows; ``unit`` names each row's delivery unit.

        Rows of units merged before are skipped, so merging the same deliveries
        again changes nothing.  Returns the rows merged.
        """
        checkpoint_root(self.spark)
        done = self.merged_units().select(F.col("unit").alias("_unit")).distinct()
        fresh = deliveries.withColumn("_unit", unit.cast("string")).join(done, "_unit", "left_anti")
        incoming = fresh.select(
            "_unit",
            *self.record.fieldNames(),
            F.col(batch_col).alias("last_batch_id"),
            F.col(time_col).alias("last_loaded_at"),
            F.lit(1).cast("bigint").alias("deliveries"),
        ).checkpoint(eager=True)
        touched = self._touched(incoming)
        if not touched:
            return 0
        units = incoming.groupBy(F.col("_unit").alias("unit"), F.col("last_batch_id").alias("batch_id")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        self._write(self._read(touched).unionByName(incoming.drop("_unit")), units, touched)
        return incoming.count()
