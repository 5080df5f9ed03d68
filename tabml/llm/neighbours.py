"""Nearest vectors by a block matrix join, with int8 products and exact distances for the close ones.

Queries and candidates are dealt into blocks, and every pair of blocks is one
group.  There a matrix product of int8 codes estimates all distances.  The
rounding errors of the codes bound each true distance from both sides, so a
candidate whose lower bound exceeds what k others certainly reach is out.  The
rest are measured in double precision, and the best are merged by heaps.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.storage import stored

#: Expected vectors in a block of queries and of candidates.
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
#: Queries and candidates in one matrix product, and pairs measured at a time.
_TILE = (512, 2048)
_PAIRS = 1 << 15
#: Components whose int8 products add up exactly in single precision.
_EXACT = (1 << 24) // (127 * 127)


class _Codes:
    """Int8 codes of vectors, with the scale and the length of the rounding error of each."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("vec_id").to_numpy()
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        self.vectors = flat.reshape(len(self.ids), -1).astype(np.float64)
        self.scale = np.abs(self.vectors).max(1) / 127
        codes = np.rint(self.vectors / self.scale[:, None])
        self.error = np.sqrt(((self.vectors - codes * self.scale[:, None]) ** 2).sum(1))
        self.square = (codes**2).sum(1) * self.scale**2
        self.codes = codes.astype(np.int8)


def _estimates(queries: _Codes, q: slice, others: _Codes, c: slice) -> tuple[np.ndarray, np.ndarray]:
    """Distances between the codes of two tiles, and how far the true ones may be from them."""
    a, b = queries.codes[q], others.codes[c]
    products = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], _EXACT):
        # Whole numbers below 2**24: single precision multiplies and adds them without error.
        products += a[:, at : at + _EXACT].astype(np.float32) @ b[:, at : at + _EXACT].astype(np.float32).T
    squares = queries.square[q, None] + others.square[c]
    squares -= 2 * products * queries.scale[q, None] * others.scale[c]
    slack = 1e-7 * np.sqrt(queries.square[q, None] + others.square[c])  # for rounding in this function
    return np.sqrt(np.maximum(squares, 0)), queries.error[q, None] + others.error[c] + slack


def _nearest(queries: _Codes, others: _Codes, k: int) -> list[list[tuple[float, int]]]:
    """The k nearest of the candidates to each query, as sorted (distance, id) pairs; never the query's own id."""
    best: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    for at in range(0, len(queries.ids), _TILE[0]):
        q = slice(at, at + _TILE[0])
        for start in range(0, len(others.ids), _TILE[1]):
            c = slice(start, start + _TILE[1])
            near, error = _estimates(queries, q, others, c)
            near[queries.ids[q, None] == others.ids[c]] = np.inf
            reach = np.array([b[k - 1][0] if len(b) == k else np.inf for b in best[q]])
            if near.shape[1] > k:
                reach = np.minimum(reach, np.partition(near + error, k - 1, axis=1)[:, k - 1])
            rows, columns = np.nonzero((near - error <= reach[:, None]) & np.isfinite(near))
            distances = np.concatenate(
                [
                    np.sqrt(((queries.vectors[q][rows[n : n + _PAIRS]] - others.vectors[c][columns[n : n + _PAIRS]]) ** 2).sum(1))
                    for n in range(0, len(rows), _PAIRS)
                ]
                or [np.zeros(0)]
            )
            ids = others.ids[c][columns]
            order = np.lexsort((ids, distances, rows))
            rows, distances, ids = rows[order], distances[order], ids[order]
            firsts = np.searchsorted(rows, np.arange(len(near) + 1))
            for n, (lo, hi) in enumerate(zip(firsts, firsts[1:])):
                if lo < hi:
                    found = zip(distances[lo : min(hi, lo + k)].tolist(), ids[lo : min(hi, lo + k)].tolist())
                    best[at + n] = list(islice(heapq.merge(best[at + n], found), k))
    return best


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors to each one that ``is_query`` selects, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance in
    double precision), nearest first and ties by smaller id; all candidates if
    there are fewer.  The answer is exact.  Vectors that are null, zero, or hold
    null or non-finite components take no part, nor do rows without an id.  Of
    rows with one id, the smallest vector counts.  Vectors of different lengths
    are never compared.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = stored(
        vectors.where(usable)
        .select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"), is_query.alias("is_query"))
        .where("vec_id is not null")
        .groupBy("vec_id")
        .agg(F.min_by("vector", F.struct("vector")).alias("vector"), F.max("is_query").alias("is_query"))
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = -(-total // CANDIDATE_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    queries = rows.where("is_query").select("vec_id", "vector", size, block(down).alias("row"), every(across).alias("column"))
    others = rows.select("vec_id", "vector", size, every(down).alias("row"), block(across).alias("column"))

    def compare(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if asked.num_rows and candidates.num_rows:
            codes = _Codes(asked)
            best = _nearest(codes, _Codes(candidates), k)
            found = [(q, i, d) for q, pairs in zip(codes.ids.tolist(), best) for d, i in pairs]
        columns = zip(*found) if found else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(list(map(pa.array, columns, types)), ["query_id", "vec_id", "score"])

    keys = ["size", "row", "column"]
    pairs = (
        queries.groupBy(*keys)
        .cogroup(others.groupBy(*keys))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        pairs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
