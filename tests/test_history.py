"""History merges: reference SQL, repeated and reordered merges, stops in the middle of one."""

import pytest
from pyspark.sql import functions as F

from tabml.operators.history import HistoryStore
from tabml.operators.versions import record_versions, valid_at
from tabml.plans import history as hs
from tabml.plans.reference_sql import reference_sql
from tabml.session import fresh_dir
from tabml.sources.schemas import PASSENGER_TRAIN
from tabml.sources.tables import read_table
from tabml.streaming.batches import ingest_batches_stream

from conftest import assert_same_rows


def test_matches_reference_sql(spark, small_dir):
    for _ in range(2):  # the second run finds everything merged
        assert_same_rows(hs.upsert_passenger_history(spark, small_dir), reference_sql("upsert_passenger_history"),
                         small_dir)


def test_remerge_changes_nothing_and_order_does_not_matter(spark, small_dir):
    batches = read_table(spark, small_dir, "passenger_batches")
    one = hs.passenger_store(spark, small_dir, fresh_dir(spark, small_dir, "t-history"))
    one.merge(batches, hs.batch_unit())
    first = sorted(one.read().collect())
    assert one.merge(batches, hs.batch_unit()) == 0
    assert sorted(one.read().collect()) == first

    two = hs.passenger_store(spark, small_dir, fresh_dir(spark, small_dir, "t-history"))
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    for b in reversed(ids):
        two.merge(batches.filter(F.col("batch_id") == b), hs.batch_unit())
    assert sorted(two.read().collect()) == first
    counts = {r.batch_id: r["count"] for r in batches.groupBy("batch_id").count().collect()}
    for store in (one, two):
        assert {r.batch_id: r.rows for r in store.merged_units().collect()} == counts
    # Buckets of the base files were written anew once in one merge, and again with every batch in the other.
    assert 0 < len(one.replaced_folders()) <= one.buckets < len(two.replaced_folders())


@pytest.mark.parametrize("job", [hs.upsert_passenger_history, ingest_batches_stream], ids=lambda j: j.__name__)
@pytest.mark.parametrize("stops_at", [0, 1])
def test_a_stop_before_the_switch_changes_no_count(spark, small_dir, tmp_path, monkeypatch, job, stops_at):
    """The job stops after all files of a commit are written, and is started again."""
    for name in ("passenger_train", "passenger_test", "passenger_batches"):
        read_table(spark, small_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    switch = HistoryStore._switch

    def stop(self, commit, buckets):
        if commit == stops_at:
            raise RuntimeError("stopped")
        switch(self, commit, buckets)

    monkeypatch.setattr(HistoryStore, "_switch", stop)
    with pytest.raises(Exception, match="stopped"):
        job(spark, str(tmp_path))
    monkeypatch.setattr(HistoryStore, "_switch", switch)
    for _ in range(2):
        assert_same_rows(job(spark, str(tmp_path)), reference_sql("upsert_passenger_history"), small_dir)


def test_several_files_per_bucket_and_an_empty_start(spark, small_dir):
    batches = read_table(spark, small_dir, "passenger_batches")
    stores = [
        HistoryStore(spark, fresh_dir(spark, small_dir, "t-history"), "PassengerId", PASSENGER_TRAIN, *size)
        for size in ((64, 1), (3, 4))
    ]
    for store in stores:
        assert store.last_commit() is None and store.read().isEmpty()
        store.initialize(batches.limit(0))
        assert store.merge(batches, hs.batch_unit()) == batches.count()
    assert sorted(map(str, stores[0].read().collect())) == sorted(map(str, stores[1].read().collect()))


def test_versions_match_reference_sql_and_end_in_the_current_record(spark, small_dir):
    versions = hs.version_passenger_history(spark, small_dir)
    assert_same_rows(versions, reference_sql("version_passenger_history"), small_dir)
    names = PASSENGER_TRAIN.fieldNames()
    last = versions.filter("valid_to IS NULL").select(names).collect()
    current = hs.upsert_passenger_history(spark, small_dir).select(names).collect()
    assert sorted(map(str, last)) == sorted(map(str, current))


def test_only_changes_start_a_version(spark):
    nan = float("nan")
    rows = [
        (1, None, "a", None), (1, 1, "a", None), (1, 2, "a", nan), (1, 3, "a", nan), (1, 4, "A", nan), (1, 5, "a", nan),
        (1, 5, "a", nan), (2, 9, None, 0.5),
    ]
    df = spark.createDataFrame(rows, "k int, day int, name string, age double").orderBy(F.desc("day"))
    versions = record_versions(df, "k", "day", ["name", "age"])
    found = [tuple(r)[:5] for r in versions.orderBy("k", "version").collect()]
    assert found == [(1, 1, None, 2, "a"), (1, 2, 2, 4, "a"), (1, 3, 4, 5, "A"), (1, 4, 5, None, "a"), (2, 1, 9, None, None)]
    then = versions.filter(valid_at(F.lit(4))).collect()
    assert [(r.k, r.name) for r in then] == [(1, "A")]
