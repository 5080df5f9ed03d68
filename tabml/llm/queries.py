"""Jobs over stored tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os
from functools import lru_cache
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import (
    bpe,
    conversations,
    divergence,
    mixing,
    neighbours,
    pii,
    quality,
    quality_rules,
    repeats,
    secrets,
    simhash,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, to keep one of each group."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexed.alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and decoded text, to compare tokenized copies."""
    path = tokenizer_file("word_bpe_49k.json")
    found = bpe.decode_documents(bpe.encode_documents(_table(spark, data_dir, "documents"), path), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether line-first cleaning keeps it."""
    return quality.judge_documents(_table(spark, data_dir, "documents"), with_text=False)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4096 tokens."""
    found = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumn("over_limit", F.col("n_tokens") > 4096)


#: Weights that sources take in turn, in order of their names.
SOURCE_WEIGHTS = (5, 2, 1)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also occur elsewhere."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"), length=400)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one, to judge an embedding by its neighbours."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of a third of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    scores = toxicity.score_documents(docs, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, to remove or rotate them."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


@lru_cache(maxsize=1)
def _own_key() -> str:
    return token_hex(32)


def surrogate_key() -> str:
    """Secret that fixes all surrogates: SURROGATE_KEY, or else a random one of this application.

    With a random one nobody can restore the originals, but a later run gives other surrogates.
    """
    return os.environ.get("SURROGATE_KEY") or _own_key()


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in it, and what was replaced."""
    return pii.replace_personal_data(_table(spark, data_dir, "documents"), surrogate_key())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by rules that never see the labels of a fifth of them."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality_rules.train(docs, labels.where(~held_out))
    return quality_rules.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def shared_conversation_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings that conversations share, and the text saved by keeping each once.

    Up to five first turns of a conversation, by a hash of its id, are those of the
    first one of its hundred.
    """
    turns = _table(spark, data_dir, "conversations")
    ids = turns.where("conv_id is not null").select("conv_id").distinct()
    conv = F.col("conv_id")
    marks = conversations.with_shared_openings(
        conversations.turn_marks(turns), ids, conv - conv % 100, F.crc32(conv.cast("string")) % 6, longest=5
    )
    return conversations.prefix_trie(marks, ids).withColumnRenamed("saved_chars", "saved_tokens")


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words are from those of other sources, and the words that mark it."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"), min_docs=3, top=200)
