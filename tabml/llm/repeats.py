"""Removing long passages that occur more than once, within a document or across documents.

Every string of ``length`` bytes is compared with every other one, without
moving them all.  Each string is represented by the q-gram in it with the
smallest hash; equal strings have equal ones at equal places, so only strings
that share a q-gram can be equal.  Neighbouring strings with the same q-gram
form a stretch of text.  Stretches that occur in full elsewhere are settled by
their hash.  The others, mostly at the edges of copied passages, are brought
together by q-gram, and their suffixes are sorted by bucket-pointer refinement.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import slices
from tabml.llm.storage import stored

#: Stretches of one q-gram up to which their suffixes are sorted in one task; more are compared string by string.
SORTED_GROUP = 2_000
#: Bytes of stretches whose suffixes are sorted at a time, if their groups allow.
_SORTED = 1 << 20
#: Strings of a text that are hashed at a time, which bounds a long text's memory.
_PIECE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _hashing(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and powers of the hash's factor and of its inverse."""

    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    table = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
    return table, powers(_FACTOR), powers(pow(_FACTOR, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits, so that its high bits depend on all of them."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def stretches(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all strings of ``length`` bytes into runs that share their q-gram.

    Returns for each run the hash of the q-gram, the hash of the whole stretch
    (with the q-gram's place in it), and the first and last start.
    """
    size = _PIECE + length
    found = [
        _stretches(text[at : at + size - 1], length, at, _hashing(size))
        for at in range(0, len(text) - length + 1, _PIECE)
    ]
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _stretches(piece: bytes, length: int, offset: int, hashing: tuple) -> tuple[np.ndarray, ...]:
    table, powers, inverse = hashing
    n, q = len(piece), max(1, length // 4)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(table[np.frombuffer(piece, np.uint8)] * inverse[:n], out=sums[1:])
    grams = _mix((sums[q:] - sums[:-q]) * powers[: n - q + 1])
    # The leftmost of the smallest q-grams in each string: minima of blocks from both sides.
    keys = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    width, count = length - q + 1, n - length + 1
    blocks = np.append(keys, np.full(-len(keys) % width, ~np.uint64(0))).reshape(-1, width)
    onwards = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(back[:count], onwards[width - 1 : width - 1 + count])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], count) - 1
    place = (least[first] & _PLACE).astype(np.int64)
    whole = _mix((sums[last + length] - sums[first]) * powers[first])
    whole = _mix(whole ^ ((place - first) << 32 | (last - first)).astype(np.uint64))
    return grams[place].view(np.int64), whole.view(np.int64), first + offset, last + offset


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """Which strings of ``length`` bytes in the joined ``texts`` occur twice, as a mask over their starts.

    Bucket-pointer refinement: suffixes start in buckets by their first bytes.  A
    bucket's pointer is the place of its first suffix in sorted order.  Each round
    sorts every bucket by the pointers of the suffixes further on, which doubles
    the compared length, and gives its parts new pointers that the next round
    uses.  Suffixes alone in their bucket are settled and drop out.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes from here to the text's end
    known = min(8, length)
    open_at = np.flatnonzero(room >= known)
    grams = np.zeros(len(open_at), np.uint64)
    for k in range(known):
        grams = grams << np.uint64(8) | data[open_at + k]
    pointers = np.full(len(data), -1, np.int64)
    order = np.argsort(grams, kind="stable")
    open_at = _point(pointers, open_at[order], grams[order], None)
    while known < length:
        step = min(known, length - known)
        open_at = open_at[room[open_at] >= known + step]
        old, further = pointers[open_at], pointers[open_at + step]
        order = np.lexsort((further, old))
        open_at = _point(pointers, open_at[order], further[order], old[order])
        known += step
    mask = np.zeros(len(data), bool)
    mask[open_at] = True
    return mask


def _point(pointers: np.ndarray, at: np.ndarray, keys: np.ndarray, old: np.ndarray | None) -> np.ndarray:
    """Give sorted suffixes the pointers of their new buckets; return those that share one."""
    if not len(at):
        return at
    place = np.arange(len(at))
    moved = np.append(True, keys[1:] != keys[:-1])
    if old is not None:
        bucket = np.append(True, old[1:] != old[:-1])
        moved |= bucket
        place = place - np.maximum.accumulate(np.where(bucket, place, 0)) + old
    starts = np.flatnonzero(moved)
    sizes = np.diff(np.append(starts, len(at)))
    pointers[at] = np.repeat(place[starts], sizes)
    return at[np.repeat(sizes > 1, sizes)]


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text, so that equal texts are handled once."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``text_key`` and byte ranges (``start``, ``end``) covered by strings that also start elsewhere.

    ``docs`` has ``doc_id``, ``text`` (binary) and ``text_key``.  The ranges of a
    text may overlap; together they cover exactly the repeated bytes.
    """

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, 2):
            found = [stretches(t or b"", length) for t in part.column(2).to_pylist()]
            rows = pa.array(np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows), *columns],
                ["text_key", "doc_id", "gram", "whole", "first", "last"],
            )

    runs = stored(
        docs.where(F.length("text") >= length)
        .select("text_key", "doc_id", "text")
        .mapInArrow(
            cut,
            "text_key struct<a: long, b: long>, doc_id long, gram long, whole long, first long, last long",
        )
    )
    variants = runs.groupBy("gram", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("text_key", "doc_id", "first", "last")).alias("one")
    )
    variants = stored(variants)
    settled = (
        runs.join(variants.where("times > 1").select("gram", "whole"), ["gram", "whole"])
        .select("text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
        .distinct()
    )
    groups = variants.groupBy("gram").agg(F.count("*").alias("variants")).where("variants > 1")
    unsettled = (
        variants.join(groups, "gram")
        .groupBy("one.text_key", "one.doc_id")
        .agg(F.collect_list(F.struct("gram", "whole", "variants", "times", "one.first", "one.last")).alias("runs"))
        .select(F.col("text_key").alias("of_text"), F.col("doc_id").alias("of_id"), "runs")
    )
    here = (F.col("text_key") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("of_id"))
    texts = F.transform(
        "runs",
        lambda r: F.struct(
            *[r[c].alias(c) for c in ("gram", "whole", "variants", "times", "first")],
            F.substring(F.col("text"), r["first"].cast("int") + 1, (r["last"] - r["first"] + length).cast("int")).alias(
                "text"
            ),
        ),
    )
    pieces = stored(
        docs.join(unsettled, here)
        .select("text_key", F.explode(texts).alias("run"))
        .select("text_key", "run.*")
        .dropDuplicates(["gram", "whole"])
    )
    sorted_here = _by_sorting(pieces.where(F.col("variants") <= SORTED_GROUP), length)
    compared = _by_string(pieces.where(F.col("variants") > SORTED_GROUP), length)
    return settled.union(sorted_here).union(compared)


def _by_sorting(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of stretches that occur once, from the sorted suffixes of each q-gram's stretches."""

    def sort(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(parts):
            texts = group.column("text").to_pylist()
            mask = repeated_starts(texts, length)
            ends = np.cumsum([len(t) for t in texts])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
            starts, stops = edges[::2], edges[1::2]  # a stretch's last starts never match, so no run crosses texts
            row = np.searchsorted(ends, starts, side="right")
            begin = ends[row] - np.array([len(t) for t in texts])[row] if len(row) else row
            first = group.column("first").to_numpy()[row]
            once = group.column("times").to_numpy()[row] == 1
            yield pa.RecordBatch.from_arrays(
                [
                    group.column("text_key").combine_chunks().take(pa.array(row[once])),
                    pa.array((first + starts - begin)[once]),
                    pa.array((first + stops - begin - 1 + length)[once]),
                ],
                ["text_key", "start", "end"],
            )

    together = pieces.select("gram", "text_key", "times", "first", "text").repartition("gram")
    return together.sortWithinPartitions("gram").mapInArrow(
        sort, "text_key struct<a: long, b: long>, start long, end long"
    )


def _whole_groups(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join and cut batches sorted by ``gram`` into tables of whole groups, of about ``_SORTED`` bytes."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for part in slices(parts, 4, _SORTED):
        grams = part.column(0).to_numpy()
        if size >= _SORTED:
            # Up to here the last group may go on; what follows it starts a new table.
            same = int(np.searchsorted(grams, kept[-1].column(0)[-1].as_py(), side="right"))
            if same < len(grams):
                yield pa.Table.from_batches([*kept, part.slice(0, same)])
                kept, size, part = [], 0, part.slice(same)
        kept.append(part)
        size += part.column(4).nbytes
    if kept:
        yield pa.Table.from_batches(kept)


def _by_string(pieces: DataFrame, length: int) -> DataFrame:
    """As ``_by_sorting``, for q-grams with very many stretches: every string is counted under its own hash."""
    string = F.substring(F.col("text"), F.col("at") + 1, F.lit(length))
    strings = pieces.select(
        "text_key", "times", "first", "text", F.explode(F.sequence(F.lit(0), F.length("text") - length)).alias("at")
    ).select("text_key", "times", (F.col("first") + F.col("at")).alias("start"), _text_key(string).alias("string"))
    again = strings.groupBy("string").agg(F.count("*").alias("found")).where("found > 1").select("string")
    return (
        strings.where("times = 1").join(again, "string").select("text_key", "start", (F.col("start") + length).alias("end"))
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes, and strings don't cross texts.  Overlapping
    occurrences count, and all are judged on the input, so no copy of a passage
    stays.  Returns for every row ``doc_id``, ``n_bytes``, the removed ``spans``
    (maximal, from ``start`` to before ``end``) and the ``kept`` bytes, which may
    end inside a character.  Null and empty texts give no spans and no bytes.
    Repeated rows are copies of each other.
    """
    if length < 1:
        raise ValueError("length must be positive")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("text_key", _text_key(F.col("text")))
    ranges = (
        repeated_ranges(rows, length)
        .groupBy(F.col("text_key").alias("of_text"))
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    )

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            found = [_remove(t, r) for t, r in zip(part.column(1).to_pylist(), part.column(2))]
            spans, kept = zip(*found) if found else ((), ())
            sizes = pa.array([len(t) for t in part.column(1).to_pylist()], pa.int64())
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), sizes, pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return (
        rows.join(ranges, F.col("text_key") == F.col("of_text"), "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    )


def _remove(text: bytes, ranges: pa.ListScalar) -> tuple[list[dict], bytes]:
    """Merged spans of the ranges, and the text without them."""
    if not ranges.is_valid:
        return [], text
    starts = ranges.values.field("start").to_numpy()
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ranges.values.field("end").to_numpy()[order])
    apart = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[apart].tolist(), ends[np.append(np.flatnonzero(apart)[1:] - 1, len(ends) - 1)].tolist()
    kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
    return [{"start": a, "end": b} for a, b in zip(starts, ends)], kept
