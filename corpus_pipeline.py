"""From raw documents to token ids: the steps that prepare a text corpus for training.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one adds their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import bpe, mixing, pii, quality, queries, simhash
from tabml.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(rows: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the texts as they are now."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly such lines."""
    return _documents(quality.clean_documents(docs.select(COLUMNS)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id."""
    return _documents(simhash.drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return _documents(pii.replace_personal_data(docs.select(COLUMNS), queries.surrogate_key()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents, so that sources have the shares that their weights ask for."""
    mixed = mixing.mix_sources(docs.select(COLUMNS), queries.SOURCE_WEIGHTS)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return _documents(mixed.where("copies > 0").withColumn("copy", copies))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, one row for each copy in the mix."""
    return bpe.encode_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's rows are written before the next reads them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
