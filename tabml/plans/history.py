"""The per-passenger history: current record per passenger from the raw files and arrived batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.history import HistoryStore
from tabml.operators.prep import union_by_name
from tabml.operators.versions import record_versions
from tabml.plans.preparation import read_raw
from tabml.session import fresh_dir, shared_workspace
from tabml.sources.schemas import PASSENGER_TRAIN
from tabml.sources.tables import files_state, read_table, write_table

OUTPUT_COLS = PASSENGER_TRAIN.fieldNames() + ["last_batch_id", "last_loaded_at", "deliveries"]


def passenger_store(spark: SparkSession, data_dir: str, path: str) -> HistoryStore:
    """The history store at ``path``, started from the labelled and unlabelled raw files if it is new."""
    store = HistoryStore(spark, path, "PassengerId", PASSENGER_TRAIN)
    store.initialize(union_by_name(*read_raw(spark, data_dir)))
    return store


def history_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job keeps the history of these input files, also for later applications.

    Rewritten files may change deliveries that were merged already, so they start a new history.
    """
    state = files_state(spark, data_dir, "passenger_train", "passenger_test", "passenger_batches")
    return shared_workspace(spark, data_dir, "history", job, state)


def batch_unit(col: str = "batch_id") -> F.Column:
    return F.concat(F.lit("batch-"), F.col(col).cast("string"))


def upsert_passenger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every batch not merged yet into the stored history; the latest delivery per passenger wins."""
    store = passenger_store(spark, data_dir, history_folder(spark, data_dir, "upsert"))
    store.merge(read_table(spark, data_dir, "passenger_batches"), batch_unit())
    return store.read().select(*OUTPUT_COLS)


def version_passenger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each passenger's record, so that past training data can be rebuilt.

    Rows of the raw files were delivered before every batch.  ``valid_at`` picks
    the versions of a moment.
    """
    deliveries = union_by_name(*read_raw(spark, data_dir), read_table(spark, data_dir, "passenger_batches"))
    columns = [c for c in PASSENGER_TRAIN.fieldNames() if c != "PassengerId"]
    versions = record_versions(deliveries, "PassengerId", "loaded_at", columns)
    return spark.read.parquet(write_table(versions, fresh_dir(spark, data_dir, "history", "versions")))
