"""Jobs over the scoring request log: de-duplication, parsing, validation, answers.

A request can be logged more than once (client retries, repeated
deliveries); every job works on one row per request id, the earliest
delivery, taken by one grouped aggregate keyed by the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.records import allow_repeated_keys, body_kind, body_records, parsed_body, validate_records
from tabml.session import checkpoint_root
from tabml.plans.training import load_model, predictions, train_passengers
from tabml.sources.tables import read_table

KEEP = ["request_id", "client_id", "endpoint", "received_at"]


def first_deliveries(log: DataFrame, columns: tuple[str, ...] = ("client_id", "endpoint", "sent_at", "body")) -> DataFrame:
    """One row per request id: the earliest delivery, with first/last arrival and delivery count.

    ``columns`` are kept of that delivery, and only they are read.
    """
    before = [c for c in columns if c != "body"]
    agg = log.groupBy("request_id").agg(
        F.min_by(F.struct(*before, "received_at", *columns[len(before):]), "received_at").alias("_k"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.select(
        "request_id",
        *[f"_k.{c}" for c in before],
        F.col("_k.received_at").alias("first_received_at"),
        "last_received_at",
        "deliveries",
        *[f"_k.{c}" for c in columns[len(before):]],
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log reduced to one row per request id."""
    return first_deliveries(read_table(spark, data_dir, "score_requests"))


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body classified as object, array or invalid, with its record count."""
    reqs = distinct_requests(spark, data_dir)
    allow_repeated_keys(reqs)
    v = parsed_body("body")
    kind = body_kind(v)
    return reqs.select(
        "request_id",
        kind.alias("body_kind"),
        F.size(body_records(v, kind)).cast("int").alias("n_records"),
    ).withColumn("n_records", F.when(F.col("body_kind") != "invalid", F.col("n_records")))


def request_records(reqs: DataFrame) -> DataFrame:
    """Validated records of de-duplicated requests, with client and arrival time."""
    base = reqs.withColumnRenamed("first_received_at", "received_at")
    return validate_records(base, KEEP)


def validate_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every request, typed and checked, with the failed fields."""
    recs = request_records(distinct_requests(spark, data_dir))
    return recs.drop("client_id", "endpoint", "received_at")


def rejection_counts(records: DataFrame) -> DataFrame:
    """Rejected records (or unusable bodies) and distinct requests per client and reason."""
    # A valid record has no errors, so exploding them keeps only rejected records.  (A filter on
    # ``valid`` would be pushed below the projections and repeat every field check.)
    reasons = records.select("client_id", "request_id", F.explode("errors").alias("reason"))
    per_request = reasons.groupBy("client_id", "reason", "request_id").agg(F.count(F.lit(1)).alias("n"))
    return per_request.groupBy("client_id", "reason").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("requests")
    )


def rejected_records_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per client and failed field, to show callers what they send wrong."""
    return rejection_counts(request_records(distinct_requests(spark, data_dir)))


def score_records(model, records: DataFrame) -> DataFrame:
    """Probability and class for the valid records, with their request keys and arrival."""
    valid = records.filter("valid")
    return predictions(model, valid, ["request_id", "record_index", "client_id", "received_at"])


def answers(reqs: DataFrame, records: DataFrame, scored: DataFrame) -> DataFrame:
    """One answer per request: record count, rejected count and classes in body order.

    An unusable body shows as a record row without an index; a request
    without record rows sent an empty array.
    """
    per_record = records.select("request_id", "record_index").join(
        scored.select("request_id", "record_index", "prediction"), ["request_id", "record_index"], "left"
    )
    grouped = per_record.groupBy("request_id").agg(
        F.max(F.col("record_index").isNull()).alias("_unusable"),
        F.array_sort(
            F.collect_list(F.when(F.col("record_index").isNotNull(), F.struct("record_index", "prediction")))
        ).alias("_p"),
    )
    preds = F.transform("_p", lambda e: e["prediction"].cast("int"))
    out = reqs.select("request_id", "client_id", "endpoint").join(grouped, "request_id", "left").select(
        "request_id",
        "client_id",
        "endpoint",
        F.when(F.coalesce(F.col("_unusable"), F.lit(False)), F.lit(None).cast("array<int>"))
        .otherwise(F.coalesce(preds, F.array().cast("array<int>")))
        .alias("predictions"),
    )
    known = F.col("predictions").isNotNull()
    return out.select(
        "request_id",
        "client_id",
        "endpoint",
        F.when(known, F.size("predictions")).cast("int").alias("n_records"),
        F.when(known, F.size(F.filter("predictions", lambda p: p.isNull()))).cast("int").alias("rejected"),
        "predictions",
    )


def production_model(spark: SparkSession, data_dir: str):
    """The production model for scoring: the tuned model trained on this data folder, loaded once."""
    return load_model(train_passengers(spark, data_dir).model_path)


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered as the batch endpoint would, rejects not affecting others."""
    model = production_model(spark, data_dir)
    checkpoint_root(spark)
    # De-duplication and validation each feed two branches; materialize them once.
    reqs = distinct_requests(spark, data_dir).checkpoint(eager=True)
    records = request_records(reqs).checkpoint(eager=True)
    return answers(reqs, records, score_records(model, records))


def request_delay_by_client(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per client: requests, how many lack a client time, and the delay from sending to arrival.

    Delay is first arrival minus the client's send time, in seconds; its
    median and 95th percentile are approximate (``percentile_approx``),
    the counts exact.  A request is late when the delay exceeds
    ``late_after_seconds``.
    """
    reqs = first_deliveries(read_table(spark, data_dir, "score_requests"), ("client_id", "sent_at"))
    delay = (F.unix_micros("first_received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    return reqs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("sent_at").isNull()).alias("without_sent_at"),
        F.percentile_approx(delay, 0.5, 10000).alias("median_delay_seconds"),
        F.percentile_approx(delay, 0.95, 10000).alias("p95_delay_seconds"),
        F.count_if(delay > late_after_seconds).alias("late_requests"),
    )
