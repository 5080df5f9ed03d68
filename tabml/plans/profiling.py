"""Input checks: missing-value profiles, per-batch label counts, backfilled labels, fingerprints.

Each table is read once per check; per-column counts are computed in one
aggregate and unpivoted afterwards.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.plans.preparation import read_raw
from tabml.session import shared_workspace
from tabml.sources.tables import read_or_empty, read_table, table_path, write_table

PASSENGER_TABLES = ["passenger_train", "passenger_test", "passenger_batches"]
FINGERPRINT_TABLES = ["passenger_train", "passenger_test", "passenger_batches", "score_requests"]


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, NaNs (double columns) and blank strings, in one pass."""
    cells = []
    for f in df.schema:
        c = F.col(f.name)
        nans = F.count_if(F.isnan(c)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(0)
        blanks = F.count_if(c.rlike(r"^\s*$")) if isinstance(f.dataType, T.StringType) else F.lit(0)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count_if(c.isNull()).cast("bigint").alias("nulls"),
                nans.cast("bigint").alias("nans"),
                blanks.cast("bigint").alias("blanks"),
            )
        )
    row = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*cells).alias("_cells"))
    return row.select(F.lit(table_name).alias("table_name"), "row_count", F.inline("_cells")).select(
        "table_name", "column_name", "row_count", "nulls", "nans", "blanks"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and blank counts per column of each raw passenger table."""
    parts = [missing_profile(read_table(spark, data_dir, t), t) for t in PASSENGER_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, unlabelled and positive rows per arrived batch, with its load window."""
    b = read_table(spark, data_dir, "passenger_batches")
    return b.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("Survived").isNotNull()).alias("labelled"),
        F.count_if(F.col("Survived").isNull()).alias("unlabelled"),
        F.count_if(F.col("Survived") == 1).alias("positives"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def label_backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: labels arriving for unlabelled-file passengers, and passengers new to both files."""
    train, test = read_raw(spark, data_dir)
    known = (
        test.select("PassengerId", F.lit(True).alias("in_test"), F.lit(False).alias("in_train"))
        .unionByName(train.select("PassengerId", F.lit(False).alias("in_test"), F.lit(True).alias("in_train")))
        .groupBy("PassengerId")
        .agg(F.max("in_test").alias("in_test"), F.max("in_train").alias("in_train"))
    )
    b = read_table(spark, data_dir, "passenger_batches").select("batch_id", "PassengerId", "Survived")
    flagged = b.join(known, "PassengerId", "left")
    in_test = F.coalesce(F.col("in_test"), F.lit(False))
    in_train = F.coalesce(F.col("in_train"), F.lit(False))
    per_id = flagged.groupBy("batch_id", "PassengerId").agg(
        F.count_if(in_test & F.col("Survived").isNotNull()).alias("backfilled_rows"),
        F.max(~in_test & ~in_train).alias("is_new"),
    )
    return per_id.groupBy("batch_id").agg(
        F.sum("backfilled_rows").cast("bigint").alias("backfilled_rows"),
        F.count_if(F.col("backfilled_rows") > 0).alias("backfilled_ids"),
        F.count_if(F.col("is_new")).alias("new_ids"),
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers delivered with both labels: how often with each, and the latest one.

    Rows of the training file count as delivered before every batch.
    """
    cols = ["PassengerId", "Survived", "loaded_at"]
    train = read_raw(spark, data_dir)[0].withColumn("loaded_at", F.lit(None).cast("timestamp"))
    batches = read_table(spark, data_dir, "passenger_batches").filter("Survived IS NOT NULL")
    moment = F.coalesce(F.unix_micros("loaded_at"), F.lit(-(2**63)))
    per_id = train.select(cols).unionByName(batches.select(cols)).groupBy("PassengerId").agg(
        F.count_if(F.col("Survived") == 0).alias("negative_rows"),
        F.count_if(F.col("Survived") == 1).alias("positive_rows"),
        F.max(F.when(F.col("Survived") == 0, moment)).alias("_0"),
        F.max(F.when(F.col("Survived") == 1, moment)).alias("_1"),
        F.max("loaded_at").alias("last_labelled_at"),
    )
    last = F.when(F.col("_1") > F.col("_0"), 1).when(F.col("_1") < F.col("_0"), 0)
    return per_id.filter("negative_rows > 0 AND positive_rows > 0").select(
        "PassengerId", "negative_rows", "positive_rows", last.alias("last_label"), "last_labelled_at"
    )


def _value_text(f: T.StructField) -> F.Column:
    c = F.col(f.name)
    if isinstance(f.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def row_digest(df: DataFrame) -> F.Column:
    """md5 of a whole row, unambiguous for NULLs and column boundaries.

    Every value is written as text with its length, or as a NULL marker, so
    NULL differs from '' and text cannot slide between adjacent columns;
    timestamps are hashed as microseconds, independent of the session time zone.
    """
    parts = []
    for f in df.schema:
        text = _value_text(f)
        parts.append(
            F.when(text.isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.md5(F.concat_ws("|", *parts))


def content_fingerprint(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count and an order-independent content hash, optionally per group.

    The row digests are cut into four 32-bit pieces and each piece is summed
    as a decimal.  Sums do not depend on row order or partitioning, they are
    computed with partial aggregation, and they change when any row or the
    number of copies of a row changes.
    """
    return _with_hash(df.groupBy(*(by or [])).agg(*_digest_sums(df)))


def _digest_sums(df: DataFrame) -> list[F.Column]:
    digest = row_digest(df)
    pieces = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("decimal(12,0)") for i in range(4)]
    return [F.count(F.lit(1)).alias("row_count"), *[F.sum(p).cast("decimal(38,0)").alias(h) for h, p in zip(_SUMS, pieces)]]


def _with_hash(sums: DataFrame) -> DataFrame:
    return sums.withColumn("content_hash", F.concat_ws("-", *[F.col(h).cast("string") for h in _SUMS])).drop(*_SUMS)


_SUMS = [f"_h{i}" for i in range(4)]
_FILE = ["file_path", "file_size", "file_modification_time"]
_LEDGER = ("file_path string, file_size bigint, file_modification_time timestamp, row_count bigint, "
           + ", ".join(f"{h} decimal(38,0)" for h in _SUMS))


class FileDigests:
    """Row counts and digest sums of a stored table, kept per file under ``ledger``.

    They add up to the table's fingerprint.  A file is read once; it is known
    again by its path, size and time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str, ledger: str):
        self.spark = spark
        self.table = read_table(spark, data_dir, table)
        files = spark.read.format("binaryFile").load(table_path(data_dir, table))
        self.files = files.select("path", *[f"_metadata.{c}" for c in _FILE])
        self.ledger = ledger

    def _known(self) -> DataFrame:
        # Two runs at once may both have noted a file.
        return read_or_empty(self.spark, self.ledger, _LEDGER).dropDuplicates(_FILE)

    def unread(self) -> list[str]:
        """Files that are new or rewritten since the last ``fingerprint``."""
        return [r.path for r in self.files.join(self._known(), _FILE, "left_anti").collect()]

    def fingerprint(self) -> DataFrame:
        """As ``content_fingerprint`` of the whole table, reading only the unread files."""
        unread = self.unread()
        if unread:
            rows = self.spark.read.schema(self.table.schema).parquet(*unread)
            sums = rows.groupBy(*[F.col(f"_metadata.{c}").alias(c) for c in _FILE]).agg(*_digest_sums(rows))
            write_table(sums, self.ledger, mode="append")
        current = self._known().join(self.files, _FILE, "left_semi")
        whole = current.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
                            *[F.sum(h).cast("decimal(38,0)").alias(h) for h in _SUMS])
        return _with_hash(whole)


def input_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and content hash of every raw input table; files read by an earlier run are not read again."""

    def fingerprint(table: str) -> DataFrame:
        ledger = shared_workspace(spark, data_dir, "fingerprints", table)
        found = FileDigests(spark, data_dir, table, ledger).fingerprint()
        return found.select(F.lit(table).alias("table_name"), "row_count", "content_hash")

    with ThreadPoolExecutor(max_workers=len(FINGERPRINT_TABLES)) as pool:  # many small jobs
        parts = list(pool.map(fingerprint, FINGERPRINT_TABLES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and content hash of each arrived batch."""
    b = read_table(spark, data_dir, "passenger_batches")
    return content_fingerprint(b, ["batch_id"]).select("batch_id", "row_count", "content_hash")
