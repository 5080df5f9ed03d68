"""Readers and writers for stored tables (Parquet by default, CSV on request)."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``base_dir`` with its declared schema.

    The schema is declared rather than inferred, so the types are fixed and
    no extra pass over the files is needed.  Column pruning and filters are
    pushed to the Parquet scan by the optimizer.
    """
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, directory: str, pattern: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files and tables under ``directory`` that match ``pattern``, as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder; a pattern finds a table in one file as well.
    return reader.parquet(f"{directory.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]")


def read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet table that a job keeps at ``path``; without rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# CSV options that keep text exactly: a doubled quote is a literal quote, white space around a
# value is part of it (Spark trims it by default when writing), and a value may hold line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def _read_exactly(reader: DataFrameReader, path: str, schema: T.StructType | None) -> DataFrame:
    """CSV files as they were written: an empty text ("") stays different from NULL (nothing).

    The reader gives both as NULL, unless it puts another text in the place of
    an empty one.  That text is new for each call, so no value can equal it.
    """
    empty = f"empty-{uuid.uuid4().hex}"
    reader = reader.options(**CSV_OPTIONS, multiLine=True, emptyValue=empty)
    rows = (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header, as ``write_table`` writes it: every value comes back as it was.

    Values may hold line breaks, so each file is read by one task; write large
    tables to many files.
    """
    return _read_exactly(spark.read, path, schema)


def read_parts(spark: SparkSession, directory: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every ``*.csv`` part file of a directory written by a Spark job."""
    return _read_exactly(spark.read.options(pathGlobFilter="*.csv", enforceSchema=False), directory, schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``; CSV gets a header, quote-doubling escapes and untrimmed values."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def files_state(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A short text that changes when files of the named tables are added, removed or rewritten.

    Lists the files with their sizes and times, and opens none of them.
    """
    digests = []
    for name in names:
        files = spark.read.format("binaryFile").load(table_path(data_dir, name)).select("path", "length", "modificationTime")
        digest = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)")).cast("string")
        digests.append(files.agg(digest).first()[0] or "")
    return hashlib.sha1("|".join(digests).encode()).hexdigest()[:12]
