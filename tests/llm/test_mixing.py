"""Targets against a plain loop, and what a mix takes of each source."""

import random

import pytest

from tabml.llm import mixing


def plain_targets(sizes, weights, most=3.0):
    """Share all words by weight; fill up what is above its limit and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    full: dict = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        free = sum(w for s, w in weight.items() if s not in full)
        targets = full | {s: rest * w / free for s, w in weight.items() if s not in full}
        over = {s: most * sizes[s] for s in names if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "zz", "\U0001f600", "￮", "", None][: rng.randint(1, 8)]
    sizes = {s: rng.choice([0, 1, 10, 1000, 50_000]) for s in names} | {"b": 7}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1)).collect()}
    assert found == pytest.approx(plain_targets(sizes, (5, 2, 1)))


def test_mix_comes_near_its_targets(spark, make_docs):
    rng = random.Random(5)
    rows = [(n, "w " * rng.randint(1, 300), rng.choice(["a", "a", "a", "b", None])) for n in range(900)]
    rows += [(2000, None, "a"), (2001, "", None), (7, rows[7][1], rows[7][2]), (3000, "w " * 30_000, "b"), (None, "x y", "c")]
    docs = make_docs(rows).withColumnRenamed("lang", "target").withColumnRenamed("n_chars", "rank")
    found = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert len(found) == len(rows)
    assert found[0].__fields__ == ["doc_id", "text", "target", "source", "rank", "size", "source_size", "copies"]
    for source in ("a", "b", None, "c"):
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=30)
        assert {r.copies for r in own} <= {0, 1, 2, 3}
    again = mixing.mix_sources(docs.repartition(7), (5, 2, 1)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_inclusion_follows_the_odds(spark, make_docs):
    """Over many draws of one source, long documents are taken more often than short ones."""
    rows = [(n, "w " * (400 if n % 5 == 0 else 25), "b") for n in range(1500)] + [(9999, "w " * 900_000, "a")]
    docs = make_docs(rows)
    found = mixing.mix_sources(docs, (9, 1), share=0.2).where("source = 'b'").groupBy("size").avg("copies").collect()
    share = {r["size"]: r["avg(copies)"] for r in found}
    assert 0 < share[25] < share[400] < 3


def test_empty_tables(spark, make_docs):
    docs = make_docs([(1, None, "a"), (2, "", None)])
    assert [r.copies for r in mixing.mix_sources(docs, (5, 2, 1)).collect()] == [0, 0]
    assert mixing.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0
