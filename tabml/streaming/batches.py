"""Streaming ingest of arriving passenger batches into the per-passenger history.

Each micro-batch is merged into the stored history table as one delivery
unit named after its micro-batch id; a unit already merged is skipped, and
the stream checkpoint records consumed files, so a restart neither loses nor
repeats deliveries.  The store also keeps the row count of every batch in
every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.history import HistoryStore
from tabml.plans.history import OUTPUT_COLS, history_folder, passenger_store
from tabml.sources.schemas import PASSENGER_BATCHES
from tabml.sources.tables import read_stream


def read_batches_stream(spark: SparkSession, directory: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, directory, file_glob, PASSENGER_BATCHES, max_files_per_trigger)


def run_batch_ingest(spark: SparkSession, store: HistoryStore, directory: str, file_glob: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Merge every available batch file into ``store`` (available-now trigger)."""

    def merge(df: DataFrame, epoch: int) -> None:
        store.merge(df, F.lit(f"epoch-{epoch}"))

    query = (
        read_batches_stream(spark, directory, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrived batches, read as a stream, merged into the history started from the raw files.

    The history and the stream's checkpoint are kept, so a second start, also by
    another application, goes on from there.
    """
    out = history_folder(spark, data_dir, "stream")
    store = passenger_store(spark, data_dir, f"{out}/history")
    run_batch_ingest(spark, store, data_dir, "passenger_batches.parquet", f"{out}/checkpoint")
    return store.read().select(*OUTPUT_COLS)
