"""Nearest vectors against all distances."""

import math
import random

import pytest

from tabml.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def plain_nearest(rows, k):
    good = {
        i: v for i, v in rows if i is not None and v and any(v) and all(x is not None and math.isfinite(x) for x in v)
    }
    return {
        q: sorted((math.dist(v, w), i) for i, w in good.items() if i != q and len(w) == len(v))[:k]
        for q, v in good.items()
        if q % 10 == 0
    }


@pytest.mark.parametrize("blocks", [None, (3, 7)])
def test_equals_all_distances(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(neighbours, "QUERY_BLOCK", blocks[0])
        monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", blocks[1] * 20)
        monkeypatch.setattr(neighbours, "_TILE", (2, 13))
        monkeypatch.setattr(neighbours, "_EXACT", 5)
    rng = random.Random(4)
    # Small numbers of eighths are exact as floats; many vectors repeat, and some lie close together.
    vector = lambda: [rng.randint(-8, 8) / 8 for _ in range(12)]
    rows = [(i, vector()) for i in range(260)]
    rows += [(i, [0.5] * 12) for i in range(300, 340)] + [(i, [100.0 + i / 8] + [0.25] * 11) for i in range(400, 430)]
    rows += [(510, None), (520, [0.0] * 12), (530, [1.0] * 11 + [None]), (540, [math.nan] * 12), (550, [math.inf] * 12)]
    rows += [(560, []), (570, [1.0, 2.0]), (580, [2.0, 2.0]), (None, vector()), (590, [3.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows] + [(*rows[10], 0)], SCHEMA)
    found: dict = {}
    for r in neighbours.nearest_neighbours(table, table.vec_id % 10 == 0).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.score, r.vec_id))
    expected = {q: n for q, n in plain_nearest(rows, 10).items() if n}
    assert {q: [i for _, i in n] for q, n in found.items()} == {q: [i for _, i in n] for q, n in expected.items()}
    assert all(a == pytest.approx(b) for q in expected for (a, _), (b, _) in zip(found[q], expected[q]))


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(table, table.vec_id % 10 == 0).count() == 0
