"""Streaming jobs over the scoring request log.

``RequestLogProcessor`` handles each micro-batch of the log (through
``foreachBatch``):

1. one row per request id, its earliest delivery in the micro-batch;
2. ids already handled by any earlier micro-batch are skipped, unless this
   delivery is earlier still.  Handled ids are stored by ranges of ids, and
   only the ranges that the micro-batch touches are read.  Ids grow with
   time, so new requests touch the last few;
3. records are validated and the valid ones scored with the model loaded
   when the processor was built;
4. accepted, rejected (quarantine) and scored records are written partitioned by (arrival month, epoch) with dynamic partition
   overwrite, so a replayed micro-batch rewrites its own output only, and
   readers of a few days prune to their months;
5. additive per-day aggregates are written for the micro-batch: valid and
   class-1 counts, and value counts of Age and Fare (with negative counts
   for deliveries it supersedes); the per-day rows (positive rate, drift of
   Age and Fare) are then recomputed from those small tables for the days
   it touched, so a refresh never re-reads the records themselves.  Each
   day is a partition of its own, so a stop never loses other days.

Every table is read with its declared schema; one without files is empty.

The stream checkpoint records which files were consumed, so a restart
neither loses nor repeats rows.  Final results read the tables and keep,
per request id, the rows of its earliest delivery.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import utc_day
from tabml.operators.drift import COLUMN, VALUE, column_list, ks_tests, long_values
from tabml.operators.records import validate_records
from tabml.plans.preparation import read_raw
from tabml.plans.requests import first_deliveries, production_model
from tabml.plans.training import predictions
from tabml.session import checkpoint_root, shared_workspace
from tabml.sources.schemas import SCORE_REQUESTS
from tabml.sources.tables import files_state, read_stream

DAY = "arrival_day"
MONTH = "arrival_month"
PARTS = [MONTH, "epoch"]
ID_RANGE = "id_range"
#: A range holds two to this power ids; the files of a full one have some tens of MB.
ID_RANGE_BITS = 22
RECORD_KEEP = ["request_id", "client_id", "received_at", DAY]
DRIFT_COLS = ["Age", "Fare"]


def score_stream(model, stream: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Validate and score the JSON records of a streaming (or batch) DataFrame with a ``body`` column.

    Stateless: every row is handled on its own, so the result can go to any
    sink in append mode.  Valid records get a probability and a class; use
    ``validate_records`` for the rejected ones.
    """
    keep = keep if keep is not None else [c for c in stream.columns if c != "body"]
    records = validate_records(stream, keep)
    return predictions(model, records.filter("valid"), keep + ["record_index"])


def read_log_stream(spark: SparkSession, directory: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log under ``directory`` as a stream of new files."""
    return read_stream(spark, directory, file_glob, SCORE_REQUESTS, max_files_per_trigger)


class RequestLogProcessor:
    """Per-micro-batch handling of the request log into accepted, rejected, scored and daily tables."""

    def __init__(self, spark: SparkSession, out_dir: str, model, reference: DataFrame):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.model = model
        checkpoint_root(spark)
        # Every micro-batch compares with the same sample, so its values are counted once.
        self.reference = reference.groupBy(COLUMN, VALUE).agg(F.count(F.lit(1)).alias("n")).checkpoint()
        none = self._arrivals(spark.createDataFrame([], SCORE_REQUESTS)).withColumn("epoch", F.lit(0))
        records = validate_records(none, RECORD_KEEP + PARTS)
        counts = f"epoch int, {MONTH} date, {DAY} date"
        self.schemas = {
            "handled": f"request_id bigint, received_at timestamp, {ID_RANGE} bigint, epoch int",
            "accepted": records.schema,
            "rejected": records.schema,
            "scored": predictions(model, records, RECORD_KEEP + PARTS + ["record_index"]).schema,
            "day_values": f"{COLUMN} string, {VALUE} double, n bigint, {counts}",
            "day_rates": f"valid_records bigint, predicted_positive bigint, {counts}",
            "daily_rate": f"valid_records bigint, predicted_positive bigint, positive_rate double, {DAY} date",
            "daily_drift": f"{COLUMN} string, ref_n bigint, cur_n bigint, statistic double, p_value double, "
            f"drift boolean, {DAY} date",
        }

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _read(self, name: str) -> DataFrame:
        """A table of the stream; empty before its first write."""
        try:
            return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schemas[name])

    @staticmethod
    def _arrivals(batch: DataFrame) -> DataFrame:
        """The earliest delivery of each request in a micro-batch, with its day and month."""
        first = first_deliveries(batch).withColumnRenamed("first_received_at", "received_at")
        return first.withColumn(DAY, utc_day("received_at")).withColumn(MONTH, F.trunc(DAY, "month"))

    def _handled(self, batch: DataFrame) -> DataFrame:
        """Handled ids in the ranges that the requests of ``batch`` fall into; other folders are not opened."""
        ranges = ",".join(str(r[0]) for r in batch.select(self._id_range()).distinct().collect())
        try:
            reader = self.spark.read.schema(self.schemas["handled"]).option("basePath", self.path("handled"))
            return reader.parquet(f"{self.path('handled')}/{ID_RANGE}={{{ranges}}}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schemas["handled"])

    @staticmethod
    def _id_range() -> F.Column:
        return F.shiftright("request_id", ID_RANGE_BITS).alias(ID_RANGE)

    def _write(self, df: DataFrame, name: str, parts: list[str] = PARTS) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(name))
        )

    def handle(self, batch: DataFrame, epoch: int) -> None:
        batch = self._arrivals(batch).checkpoint()
        earlier = (
            self._handled(batch)
            .filter(F.col("epoch") != epoch)
            .groupBy("request_id")
            .agg(F.min("received_at").alias("_seen"))
        )
        first = batch.join(earlier, "request_id", "left").filter(
            F.col("_seen").isNull() | (F.col("received_at") < F.col("_seen"))
        ).checkpoint(eager=True)
        # Requests handled before from a later delivery: that delivery's records stop counting.
        superseded = first.filter(F.col("_seen").isNotNull()).select(
            "request_id", F.col("_seen").alias("received_at"),
            F.trunc(utc_day("_seen"), "month").alias(MONTH),
        ).checkpoint(eager=True)
        first = first.drop("_seen")
        first = first.withColumn("epoch", F.lit(epoch))
        records = validate_records(first, RECORD_KEEP + [MONTH, "epoch"]).checkpoint(eager=True)
        self._write(first.select("request_id", "received_at", self._id_range(), "epoch"), "handled", [ID_RANGE, "epoch"])
        self._write(records.filter("valid"), "accepted")
        self._write(records.filter("NOT valid"), "rejected")
        scored = predictions(self.model, records.filter("valid"), RECORD_KEEP + PARTS + ["record_index"])
        scored = scored.checkpoint(eager=True)
        self._write(scored, "scored")

        accepted, rated = records.filter("valid"), scored
        sign_new, contributions = F.lit(1), []
        if not superseded.isEmpty():
            old_accepted = self._rows_of("accepted", superseded)
            old_scored = self._rows_of("scored", superseded)
            contributions.append((old_accepted, old_scored, F.lit(-1)))
        contributions.insert(0, (accepted, rated, sign_new))
        self._write_day_counts(contributions, epoch)
        days = records.select(DAY, MONTH)
        for acc, _, _ in contributions[1:]:
            days = days.unionByName(acc.select(DAY, MONTH))
        self._refresh_days(days.distinct())

    def _current(self, name: str) -> DataFrame:
        """Rows of a table from each request's earliest handled delivery."""
        table = self._read(name)
        handled = self._read("handled")
        earliest = handled.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
        return table.join(earliest, ["request_id", "received_at"], "left_semi")

    def _rows_of(self, name: str, deliveries: DataFrame) -> DataFrame:
        """Stored rows of the given (request_id, received_at) deliveries, pruned to their months."""
        months = [r[0] for r in deliveries.select(MONTH).distinct().collect()]
        table = self._read(name).filter(F.col(MONTH).isin(months))
        return table.join(deliveries.select("request_id", "received_at"), ["request_id", "received_at"], "left_semi")

    def _write_day_counts(self, contributions, epoch: int) -> None:
        """Per-epoch additive aggregates: value counts of Age and Fare, and valid/positive counts, per day."""
        values, rates = None, None
        for accepted, scored, sign in contributions:
            v = long_values(accepted, DRIFT_COLS, keep=[DAY, MONTH]).groupBy(DAY, MONTH, COLUMN, VALUE).agg(
                (F.count(F.lit(1)) * sign).alias("n")
            )
            r = scored.groupBy(DAY, MONTH).agg(
                (F.count(F.lit(1)) * sign).alias("valid_records"),
                (F.count_if(F.col("prediction") == 1) * sign).alias("predicted_positive"),
            )
            values = v if values is None else values.unionByName(v)
            rates = r if rates is None else rates.unionByName(r)
        self._write(values.withColumn("epoch", F.lit(epoch)), "day_values")
        self._write(rates.withColumn("epoch", F.lit(epoch)), "day_rates")

    def _day_rows(self, name: str, days: DataFrame) -> DataFrame:
        months = [r[0] for r in days.select(MONTH).distinct().collect()]
        table = self._read(name).filter(F.col(MONTH).isin(months))
        return table.join(days.select(DAY), DAY, "left_semi")

    def _replace_days(self, name: str, fresh: DataFrame) -> None:
        """Rewrite the given days of a per-day table, each as a partition of its own."""
        (
            fresh.repartition(DAY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(self.path(name))
        )

    def _refresh_days(self, days: DataFrame) -> None:
        days = days.checkpoint(eager=True)
        rate = (
            self._day_rows("day_rates", days)
            .groupBy(DAY)
            .agg(F.sum("valid_records").alias("valid_records"), F.sum("predicted_positive").alias("predicted_positive"))
            .withColumn("positive_rate", F.try_divide("predicted_positive", "valid_records"))
        )
        self._replace_days("daily_rate", rate)
        cur = self._day_rows("day_values", days).select(DAY, COLUMN, VALUE, "n")
        expected = days.select(DAY).distinct().crossJoin(F.broadcast(column_list(self.spark, DRIFT_COLS)))
        drift = ks_tests(self.reference, cur, expected, [DAY], cur_weight="n", ref_weight="n")
        self._replace_days("daily_drift", drift)

    # ------------------------------------------------------------ final results

    def records(self) -> DataFrame:
        cols = ["request_id", "record_index", "client_id", "received_at", "valid", "errors",
                "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked", "FamilySize", "IsAlone", "Title"]
        return self._current("accepted").select(*cols).unionByName(self._current("rejected").select(*cols))

    def scored(self) -> DataFrame:
        return self._current("scored").select(
            "request_id", F.col("record_index").cast("int"), "client_id", "received_at", "probability",
            "prediction",
        )

    def daily_rate(self) -> DataFrame:
        # A day keeps a row without records when all of them turn out to belong to another day.
        return self._read("daily_rate").filter("valid_records > 0").select(
            DAY, "valid_records", "predicted_positive", "positive_rate"
        )

    def daily_drift(self) -> DataFrame:
        return self._read("daily_drift").filter("cur_n > 0").select(
            DAY, COLUMN, "ref_n", "cur_n", "statistic", "p_value", "drift"
        )


def run_request_stream(spark: SparkSession, log_dir: str, log_glob: str, out_dir: str, model,
                       reference: DataFrame, max_files_per_trigger: int | None = None) -> RequestLogProcessor:
    """Consume every available file of the log (available-now trigger) through the processor."""
    processor = RequestLogProcessor(spark, f"{out_dir}/tables", model, reference)
    query = (
        read_log_stream(spark, log_dir, log_glob, max_files_per_trigger)
        .writeStream.foreachBatch(processor.handle)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return processor


@dataclass
class _Run:
    processor: RequestLogProcessor


_RUNS: dict[tuple[str, str, str], _Run] = {}
_LOCK = threading.Lock()


def request_stream(spark: SparkSession, data_dir: str) -> RequestLogProcessor:
    """Run the request-log stream over ``data_dir`` and share its tables.

    The tables and the stream's checkpoint lie in a folder that follows from the
    state of the input files.  A second start, also by another application, goes
    on from there; rewritten inputs start a new folder.
    """
    state = files_state(spark, data_dir, "passenger_train", "passenger_test", "score_requests")
    key = (spark.sparkContext.applicationId, data_dir, state)
    with _LOCK:
        if key not in _RUNS:
            model = production_model(spark, data_dir)
            train, _ = read_raw(spark, data_dir)
            reference = long_values(train, DRIFT_COLS)
            out = shared_workspace(spark, data_dir, "request_stream", state)
            _RUNS[key] = _Run(run_request_stream(spark, data_dir, "score_requests.parquet", out, model, reference))
        return _RUNS[key].processor


def validate_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the log, read as a stream, typed, from the accepted and quarantine tables."""
    return request_stream(spark, data_dir).records()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the log, read as a stream, scored by the production model."""
    return request_stream(spark, data_dir).scored()


def prediction_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: valid records and the share predicted as class 1."""
    return request_stream(spark, data_dir).daily_rate()


def request_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: KS drift of the Age and Fare sent for scoring against the training file."""
    return request_stream(spark, data_dir).daily_drift()
