"""Streams agree with their batch counterparts and survive a restart."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from tabml.plans import history, requests
from tabml.plans.preparation import read_raw
from tabml.session import fresh_dir
from tabml.streaming import batches as batch_stream
from tabml.streaming import requests as request_stream


def test_request_stream_equals_batch(spark, small_dir):
    stream_records = request_stream.validate_request_stream(spark, small_dir)
    batch_records = requests.validate_request_records(spark, small_dir)
    cols = batch_records.columns
    assert sorted(stream_records.select(*cols).collect()) == sorted(batch_records.collect())

    scored = {(r.request_id, r.record_index): r.prediction
              for r in request_stream.score_request_stream(spark, small_dir).collect()}
    answers = requests.score_request_batch(spark, small_dir).collect()
    from_batch = {}
    for a in answers:
        for i, p in enumerate(a.predictions or []):
            if p is not None:
                from_batch[(a.request_id, i)] = p
    assert scored == from_batch

    rate = request_stream.prediction_rate_by_day(spark, small_dir).collect()
    assert sum(r.valid_records for r in rate) == len(scored)
    assert all(0 <= r.predicted_positive <= r.valid_records for r in rate)


def test_batch_ingest_stream_equals_upsert(spark, small_dir):
    streamed = batch_stream.ingest_batches_stream(spark, small_dir)
    batch = history.upsert_passenger_history(spark, small_dir)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert streamed.filter(F.col("deliveries") > 0).count() > 0


def test_batch_ingest_in_several_micro_batches(spark, small_dir):
    from tabml.sources.tables import read_table

    batches = read_table(spark, small_dir, "passenger_batches")
    parts_dir = fresh_dir(spark, small_dir, "t-batch-files")
    # Rows of every batch are spread over three files, read one file per micro-batch.
    for i in range(3):
        rows = batches.filter(F.pmod(F.col("PassengerId"), F.lit(3)) == i)
        rows.coalesce(1).write.mode("append").parquet(parts_dir)
    files = spark.read.parquet(parts_dir).select(F.input_file_name()).distinct().count()
    assert files == 3
    out = fresh_dir(spark, small_dir, "t-batch-stream")
    store = history.passenger_store(spark, small_dir, f"{out}/history")
    batch_stream.run_batch_ingest(spark, store, parts_dir, "*.parquet", f"{out}/checkpoint", max_files_per_trigger=1)
    assert store.merged_units().select("unit").distinct().count() == files
    merged = store.merged_units().groupBy("batch_id").agg(F.sum("rows").alias("count"))
    assert sorted(merged.collect()) == sorted(batches.groupBy("batch_id").count().collect())
    expected = history.upsert_passenger_history(spark, small_dir)
    assert sorted(store.read().select(*history.OUTPUT_COLS).collect()) == sorted(expected.collect())
    batch_stream.run_batch_ingest(spark, store, parts_dir, "*.parquet", f"{out}/checkpoint", max_files_per_trigger=1)
    assert store.merged_units().select("unit").distinct().count() == files
    merged = store.merged_units().groupBy("batch_id").agg(F.sum("rows").alias("count"))
    assert sorted(merged.collect()) == sorted(batches.groupBy("batch_id").count().collect())


def test_stateless_score_stream_matches_batch(spark, small_dir):
    from tabml.sources.schemas import SCORE_REQUESTS

    model = requests.production_model(spark, small_dir)
    stream = (
        spark.readStream.schema(SCORE_REQUESTS)
        .option("pathGlobFilter", "score_requests.parquet")
        .parquet(small_dir)
        .select("request_id", "received_at", "body")
    )
    scored = request_stream.score_stream(model, stream)
    out = fresh_dir(spark, small_dir, "t-score-stream")
    query = (
        scored.writeStream.format("parquet").option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    streamed = spark.read.parquet(f"{out}/data")
    log = requests.read_table(spark, small_dir, "score_requests").select("request_id", "received_at", "body")
    batch = request_stream.score_stream(model, log)
    cols = ["request_id", "received_at", "record_index", "probability", "prediction"]
    assert sorted(streamed.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_daily_drift_matches_reference_sql(spark, mid_dir):
    from conftest import assert_same_rows
    from tabml.plans.reference_sql import reference_sql

    assert_same_rows(request_stream.request_drift_by_day(spark, mid_dir), reference_sql("request_drift_by_day"), mid_dir)


def test_stream_jobs_match_reference_sql(spark, mid_dir):
    from conftest import assert_same_rows
    from tabml.plans.reference_sql import reference_sql

    assert_same_rows(batch_stream.ingest_batches_stream(spark, mid_dir), reference_sql("ingest_batches_stream"), mid_dir)
    assert_same_rows(request_stream.validate_request_stream(spark, mid_dir), reference_sql("validate_request_stream"),
                     mid_dir)


class _Threes:
    """Stands in for a model: probability 1 for third-class passengers."""

    def transform(self, df):
        from pyspark.ml.functions import array_to_vector

        p = F.when(F.col("Pclass") == 3, 1.0).otherwise(0.0)
        return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))


def _log_rows(spark, rows):
    """A made-up log of (request id, day of January 2026, body)."""
    from tabml.sources.schemas import SCORE_REQUESTS

    full = [
        (i, "c", "/predict", None, datetime(2026, 1, day, 12, tzinfo=timezone.utc), body) for i, day, body in rows
    ]
    return spark.createDataFrame(full, SCORE_REQUESTS)


def test_request_stream_on_any_log(spark, small_dir):
    good = ('{"Pclass": 3, "Sex": "male", "Age": 22.0, "SibSp": 1, "Parch": 0, "Fare": 7.25, '
            '"Embarked": "S", "FamilySize": 2, "IsAlone": 0, "Title": "Mr"}')
    reference = spark.createDataFrame([("Age", 22.0), ("Fare", 8.0)], "column_name string, value double")
    out = fresh_dir(spark, small_dir, "t-any-log")
    processor = request_stream.RequestLogProcessor(spark, out, _Threes(), reference)
    assert processor.records().count() == processor.daily_rate().count() == 0
    processor.handle(_log_rows(spark, [(1, 1, "not json")]), 0)  # no valid record at first
    assert [r.valid for r in processor.records().collect()] == [False]
    processor.handle(_log_rows(spark, [(2, 2, good), (3, 2, good)]), 1)
    processor.handle(_log_rows(spark, []), 2)
    processor.handle(_log_rows(spark, [(2, 6, good), (4, 6, good)]), 3)  # request 2 again, days later
    processor.handle(_log_rows(spark, [(4, 3, good)]), 4)  # an earlier delivery arrives last
    found = {r.arrival_day.day: r.valid_records for r in processor.daily_rate().collect()}
    assert found == {2: 2, 3: 1}
    assert {r.arrival_day.day: r.cur_n for r in processor.daily_drift().filter("column_name = 'Age'").collect()} == found
    assert processor.records().count() == 4 and processor.scored().count() == 3


def test_log_without_rejects(spark, small_dir):
    reference = spark.createDataFrame([("Age", 22.0)], "column_name string, value double")
    processor = request_stream.RequestLogProcessor(spark, fresh_dir(spark, small_dir, "t-clean"), _Threes(), reference)
    processor.handle(_log_rows(spark, [(1, 1, "[]")]), 0)
    assert processor.records().count() == 0 and processor.daily_drift().count() == 0


def test_a_second_start_goes_on_from_the_first(spark, small_dir, monkeypatch):
    first = request_stream.request_stream(spark, small_dir)
    monkeypatch.setattr(request_stream, "_RUNS", {})
    again = request_stream.request_stream(spark, small_dir)
    assert again is not first and again.out == first.out
    assert again.scored().count() == first.scored().count() > 0


def test_only_touched_ranges_of_handled_ids_are_read(spark, small_dir):
    reference = spark.createDataFrame([("Age", 22.0)], "column_name string, value double")
    processor = request_stream.RequestLogProcessor(spark, fresh_dir(spark, small_dir, "t-ranges"), _Threes(), reference)
    width = 1 << request_stream.ID_RANGE_BITS
    for epoch in range(4):
        processor.handle(_log_rows(spark, [(epoch * width + n, 1, "[]") for n in range(3)]), epoch)
    seen = processor._handled(_log_rows(spark, [(3 * width + 1, 2, "[]"), (9 * width, 2, "[]")]))
    assert {r.request_id // width for r in seen.collect()} == {3}
    assert all("id_range=3/" in f for f in seen.inputFiles())
    assert processor._handled(_log_rows(spark, [(9 * width, 2, "[]")])).isEmpty()
