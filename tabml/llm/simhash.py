"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes one bit of 64 from the majority of its
shingles' hashes, so texts that share most shingles differ in few bits.
Fingerprints are split into blocks; two that differ in at most k bits agree on
all but k blocks, so a join on the blocks that must agree finds every close
pair, and the Hamming distance of each pair is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.batches import slices
from tabml.llm.components import connected_components
from tabml.llm.storage import saved

BITS = 64
SEED = 42
#: Fingerprints in one block up to which pairs are compared directly. Above it,
#: going through neighbouring values costs less than comparing all pairs.
PAIRED_BLOCK = 32
#: Shingle hashes whose bits are counted at a time, which bounds a long text's memory.
_COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Majority fingerprint of the word shingles of a UTF-8 text, as an unsigned 64-bit number.

    Letters A-Z are lower-cased and words are cut at ASCII white space.  A text
    with fewer words than a shingle counts as one shingle; a text without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _COUNTED):
        spans = zip(starts[at : at + _COUNTED], ends[at : at + _COUNTED])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long holding the 64 bits) and ``row_key`` of every row.

    Null texts count as empty.  Rows have one key if id and text are equal.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            found = [fingerprint(t or b"", shingle_words) for t in part.column(1).to_pylist()]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(signed), part.column(2)], ["doc_id", "fingerprint", "row_key"]
            )

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("binary").alias("text"),
        _row_key(id_col, text_col).alias("row_key"),
    )
    return rows.mapInArrow(batches, "doc_id long, fingerprint long, row_key struct<a: long, b: long>")


def _row_key(id_col: str, text_col: str) -> Column:
    """128 bits of the id and the text."""
    return F.struct(
        F.xxhash64(id_col, text_col).alias("a"), F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)).alias("b")
    )


def close_pairs(values: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Every link joins values at most that far apart, and any two such values are
    linked directly or through others that are.  Blocks holding many values do
    not compare all pairs: each of their values is listed under its neighbours
    (see ``_neighbours``), and those that meet under one are linked in a star.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    keyed = saved(values.select("fingerprint", F.explode(_block_keys(max_distance)).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(keyed.join(sizes, "key"))
    few = shared.where(F.col("size") <= PAIRED_BLOCK)
    a, b = few.alias("x"), few.alias("y")
    distance = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    paired = a.join(
        b,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & (distance <= max_distance),
    ).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))
    many = shared.where(F.col("size") > PAIRED_BLOCK).select("fingerprint").distinct()
    met = (
        many.select("fingerprint", F.explode(_neighbours(max_distance)).alias("near"))
        .groupBy("near")
        .agg(F.collect_set("fingerprint").alias("all"))
        .where(F.size("all") > 1)
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
        .where("a != b")
    )
    return paired.union(met).distinct()


def _block_keys(max_distance: int) -> Column:
    """One key for each two of ``max_distance`` + 2 blocks: close values agree on two at least."""
    edges = np.linspace(0, BITS, max_distance + 3).round().astype(int).tolist()
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for n, pair in enumerate(combinations(masks, 2)):
        mask = int(np.uint64(pair[0] | pair[1]).view(np.int64))
        keys.append(F.struct(F.lit(n).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def _neighbours(max_distance: int) -> Column:
    """What a value is listed under, so that those that meet are within ``max_distance`` bits.

    For 2 bits: the value and its 64 one-bit neighbours.  Two values that meet
    are one bit at most from the same neighbour, and two bits at most from each
    other.  An odd distance also leaves out one bit in turn.  At most 130 values
    can meet under one entry.
    """
    one = [F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(BITS)]
    value = F.col("fingerprint")
    if max_distance == 0:
        return F.array(F.struct(F.lit(-1).alias("left_out"), value.alias("bits")))
    bits = F.array(F.lit(0).cast("long"), *one)
    if max_distance == 2:
        return F.transform(bits, lambda b: F.struct(F.lit(-1).alias("left_out"), value.bitwiseXOR(b).alias("bits")))
    flips = bits if max_distance == 3 else F.array(F.lit(0).cast("long"))
    return F.flatten(
        F.transform(
            F.array(*one),
            lambda gone: F.array_distinct(
                F.transform(
                    flips,
                    lambda b: F.struct(
                        gone.alias("left_out"), value.bitwiseXOR(b).bitwiseAND(F.bitwise_not(gone)).alias("bits")
                    ),
                )
            ),
        )
    )


def _grouped(marked: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint``, its ``group`` and the smallest id there, from a stored table of fingerprints."""
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(values, max_distance))
    members = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    smallest = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return members.join(smallest, "group").select("fingerprint", "group", "component_id")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns for every row ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id in its group (its own if it is alone; null
    if no row of the group has an id).  Repeated rows and equal texts fall into
    one group; all texts without words do too.  An empty table gives no rows.
    """
    marked = saved(fingerprints(docs, id_col, text_col, shingle_words).drop("row_key"))
    return marked.join(_grouped(marked, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Exactly one row of ``docs`` for each group of near duplicates: one with the group's smallest id."""
    marked = saved(fingerprints(docs, id_col, text_col, shingle_words))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    chosen = marked.join(_grouped(marked, max_distance), "fingerprint").groupBy("group").agg(first.alias("_chosen"))
    same = Window.partitionBy("_key").orderBy("_key")
    return (
        docs.withColumn("_key", _row_key(id_col, text_col))
        .join(chosen.select("_chosen"), F.col("_key") == F.col("_chosen"))
        .withColumn("_copy", F.row_number().over(same))
        .where("_copy = 1")
        .select(*docs.columns)
    )
