"""How far the sources of a language differ in their words, and by which words.

Every (language, source) group gives each word of the language a smoothed share of
its text.  Two sources are compared word by word: a task takes the sorted word lists
of one pair, finds the words that both have, and prices those, the words that only
one has, and the words that neither has, in both directions at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.batches import slices
from tabml.llm.joins import attach
from tabml.llm.storage import stored

#: Total of a group's shares, which are whole numbers.
SCALE = 1_000_000_000
#: Words of a language that are compared at a time, about.
BLOCK = 1 << 14

# ASCII letters in lower case, the rest of ASCII as a space, bytes of other characters as they are.
_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def _words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Row and number of every word, and the distinct words."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = _BYTES[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(letters))
    split = pc.ascii_split_whitespace(plain)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    coded = split.flatten().dictionary_encode()
    number = coded.indices.to_numpy()
    empty = pc.index(coded.dictionary, "").as_py()  # stands before and after spaces at a text's ends
    return row[number != empty], number[number != empty], coded.dictionary


def word_counts(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``n`` occurrences in ``n_docs`` documents for every lang, source and word.

    Words are runs of letters and of characters beyond ASCII; only A-Z is turned
    to lower case.  Null columns count as empty text, every row as a document.
    Each group also has a row with a null word, so groups without words are known too.
    """
    names = ["lang", "source", "word", "n", "n_docs"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, 2):
            keys = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
            number = {key: n for n, key in enumerate(dict.fromkeys(keys))}
            group = np.array([number[key] for key in keys], np.int64)
            row, word, words = _words(part.column(2))
            size = max(1, len(words))
            # First each document's words, then those of its group.
            pairs, times = np.unique(row * size + word, return_counts=True)
            cells, place = np.unique(group[pairs // size] * size + pairs % size, return_inverse=True)
            none = len(number)
            of = np.append(cells // size, np.arange(none))
            langs, sources = (pa.array([key[k] for key in number], pa.string()).take(pa.array(of)) for k in (0, 1))
            found = pa.concat_arrays([words.take(pa.array(cells % size)), pa.nulls(none, pa.string())])
            counts = [np.bincount(place, weights, len(cells) + none).astype(np.int64) for weights in (times, None)]
            yield pa.RecordBatch.from_arrays([langs, sources, found, *map(pa.array, counts)], names)

    columns = zip(names, (lang_col, source_col, text_col))
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in columns])
    counted = rows.mapInArrow(batches, "lang string, source string, word string, n long, n_docs long")
    return counted.groupBy("lang", "source", "word").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: Column, total: Column, words: Column) -> Column:
    """One more than ``SCALE`` times the smoothed share, rounded down; exact at any size."""
    parts = (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return (F.call_function("div", parts, F.greatest(total + words, F.lit(1)).cast("decimal(20,0)")) + 1).cast("int")


def _price(p: np.ndarray, q: np.ndarray) -> int:
    """What shares ``p`` add to the divergence from ``q``, each rounded down."""
    return int(((p - q) ** 2 // q).sum())


Side = tuple[np.ndarray, np.ndarray, int]


def compare(a: Side, b: Side, size: int) -> tuple[int, int]:
    """Divergence of ``a`` from ``b``, and of ``b`` from ``a``, over ``size`` words.

    Each side is its word numbers in order, their shares, and the share of words it lacks.
    """
    if len(a[0]) > len(b[0]):
        return compare(b, a, size)[::-1]
    (few, few_shares, few_none), (many, many_shares, many_none) = a, b
    at = np.searchsorted(many, few)  # only the shorter list is gone through
    both = np.append(many, -1)[at] == few
    rest = np.ones(len(many), bool)
    rest[at[both]] = False
    neither = size - len(few) - int(rest.sum())
    p = np.concatenate([few_shares, np.full(rest.sum(), few_none)]).astype(np.int64)
    q = np.concatenate([np.where(both, np.append(many_shares, 0)[at], many_none), many_shares[rest]]).astype(np.int64)
    lacking = np.array([few_none], np.int64), np.array([many_none], np.int64)
    return _price(p, q) + neither * _price(*lacking), _price(q, p) + neither * _price(*lacking[::-1])


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _compared(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "item", "value"]
    for part in parts:
        sides = []
        for side in "ab":
            ids, shares = (_lists(part.column(f"{side}_{c}")) for c in ("ids", "shares"))
            sides.append(zip(ids, shares, part.column(f"{side}_none").to_pylist()))
        values = [compare(a, b, size) for a, b, size in zip(*sides, part.column("size").to_pylist())]
        lang, a, b = (part.column(c) for c in ("lang", "a_source", "b_source"))
        yield pa.RecordBatch.from_arrays([lang, a, b, pa.array([v[0] for v in values], pa.int64())], names)
        yield pa.RecordBatch.from_arrays([lang, b, a, pa.array([v[1] for v in values], pa.int64())], names)


def _pair_values(shares: DataFrame, groups: DataFrame, words: DataFrame) -> DataFrame:
    """Divergence of every source from every other one of its language, over all words."""
    sizes = words.groupBy("lang", "block").agg(F.count("*").alias("size"))
    listed = shares.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "share"))).alias("w"))
    # A source has a list in every block of its language, so that words it lacks are counted too.
    everywhere = groups.join(sizes, "lang", "left").na.fill(0, ["block", "size"])
    lists = stored(
        everywhere.join(listed, ["lang", "source", "block"], "left").select(
            "lang", "block", "size", "source", "none",
            F.coalesce("w.id", F.array().cast("array<int>")).alias("ids"),
            F.coalesce("w.share", F.array().cast("array<int>")).alias("shares"),
        )
    )
    side = {s: [F.col(c).alias(f"{s}_{c}") for c in ("source", "none", "ids", "shares")] for s in "ab"}
    pairs = lists.select("lang", "block", "size", *side["a"]).join(lists.select("lang", "block", *side["b"]), ["lang", "block"])
    found = pairs.where("a_source < b_source").mapInArrow(_compared, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame,
    min_docs: int = 3,
    top: int = 200,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Audit every source of every language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` gives the divergence from each other source of the language, part
    ``term`` the ``top`` words that set the source apart from its whole language.
    Only words in at least ``min_docs`` documents of the language count.  Both are
    chi-square distances of smoothed shares, in whole numbers.  Ties are ranked by
    name.  Null columns count as empty text; a language without such words has
    distances of 0, and one with a single source no pairs.
    """
    counts = stored(word_counts(docs, lang_col, source_col, text_col))
    kept = stored(
        counts.where("word is not null")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )
    block = F.pmod(F.xxhash64("word"), F.lit(kept.count() // BLOCK + 1)).cast("int")
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("word"))
    words = stored(kept.drop("n_docs").withColumn("block", block).withColumn("id", place))
    known = counts.drop("n_docs").join(words, ["lang", "word"])

    langs = words.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_n").alias("lang_total"))
    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_rows"))
    groups = (
        counts.where("word is null").select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0)
        .withColumn("none", _share(F.lit(0), F.col("total"), F.col("words")))
    )
    groups = stored(groups)
    shares = stored(
        attach(known, groups, ["lang", "source"], "n_rows").select(
            "lang", "source", "word", "block", "id",
            _share(F.col("n"), F.col("total"), F.col("words")).alias("share"),
            _share(F.col("lang_n"), F.col("lang_total"), F.col("words")).alias("lang_share"),
        )
    )
    pairs = _pair_values(shares, groups.select("lang", "source", "none"), words)
    more = (F.col("share") - F.col("lang_share")).cast("long")
    terms = shares.where(more > 0).select(
        "lang", "source", F.col("word").alias("item"), F.call_function("div", more * more, F.col("lang_share").cast("long")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [
        pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")),
        terms.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")),
    ]
    return ranked[0].unionByName(ranked[1]).select("lang", "source", "part", "item", "value", "rank")
