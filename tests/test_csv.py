"""CSV keeps every value: made-up texts that a careless reader changes, and the job that goes through it."""

import pytest

from tabml.plans import preparation
from tabml.session import fresh_dir
from tabml.sources.schemas import PASSENGER_TEST, PASSENGER_TRAIN
from tabml.sources.tables import read_csv, read_parts, write_table

TEXTS = [
    None, "", " ", "  both sides  ", 'a "quoted" name', '"', '""', "a,b", ",", "back\\slash", "\\", '\\"', "two\nlines",
    "\n", "dos\r\nlines", "lone\rreturn", "\r", "tab\t", "NULL", "null", "NaN", "#comment", "東京 Ünï", "é\u0085x", "-", "'", "0",
]


@pytest.mark.parametrize("files", [1, 5])
def test_texts_come_back(spark, small_dir, files):
    # Two columns, so that every text is once followed by a separator and once by the line's end.
    rows = [(n, a, b) for n, (a, b) in enumerate(zip(TEXTS, TEXTS[1:] + TEXTS[:1]))]
    data = spark.createDataFrame(rows, "n int, a string, b string").repartition(files)
    path = write_table(data, fresh_dir(spark, small_dir, "t-csv"), fmt="csv")
    for read in (read_csv, read_parts):
        assert sorted(tuple(r) for r in read(spark, path, data.schema).collect()) == rows


def _rows(df):
    """Rows as text, with numbers to 12 digits: means of differently cut files may differ in the last one."""
    return sorted(str([f"{v:.12g}" if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_job_equals_the_parquet_job(spark, small_dir):
    found = preparation.preprocess_csv_files(spark, small_dir)
    expected = preparation.preprocess_passengers(spark, small_dir)
    assert found.dtypes == expected.dtypes
    assert _rows(found) == _rows(expected)


def test_odd_passengers(spark, small_dir):
    nan = float("nan")
    train = [
        (1, 1, 3, 'Roe, Mr. "Al,\nJr" Bo', " male", nan, 0, 0, "T 1", 7.5, "", ""),
        (2, 0, 1, "", "", 30.0, 1, None, "", nan, None, None),
    ]
    test = [(3, 3, None, "female\n", None, 0, 0, "T\\", 8.0, "C,1", " S ")]
    raw = spark.createDataFrame(train, PASSENGER_TRAIN), spark.createDataFrame(test, PASSENGER_TEST)
    out = fresh_dir(spark, small_dir, "t-csv")
    paths = [write_table(df.repartition(3), f"{out}/{n}", fmt="csv") for n, df in enumerate(raw)]
    for _ in range(2):  # a second run replaces the files of the first
        found = preparation.preprocess_csv(spark, *paths, f"{out}/processed")
        assert _rows(found) == _rows(preparation.preprocess(*raw)[0])
