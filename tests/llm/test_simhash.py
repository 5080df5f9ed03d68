"""Fingerprints against a plain count, and groups against all pairs."""

import random

import pytest
import xxhash

from tabml.llm import simhash
from tabml.llm.components import connected_components


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, k):
    """Smallest index linked to each value, by comparing all pairs."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= k and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprint_equals_a_plain_count():
    texts = ["", " \t\n", "One", "one two", "a b c d", "A b  C\nd É é", "x " * 50, "ein\x1ezwei drei vier"]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(i * 7 % 101) for i in range(500))
    monkeypatch.setattr(simhash, "_COUNTED", 7)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize(("k", "paired"), [(0, 32), (1, 0), (2, 0), (2, 32), (3, 0)])
def test_links_connect_the_same_values_as_all_pairs(spark, monkeypatch, k, paired):
    monkeypatch.setattr(simhash, "PAIRED_BLOCK", paired)
    rng = random.Random(k)
    values = {rng.getrandbits(64) for _ in range(12)} | {0, 2**64 - 1}
    for _ in range(60):
        v = rng.choice(sorted(values))
        for b in rng.sample(range(64), rng.randint(1, k + 1)):
            v ^= 1 << b
        values.add(v)
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    links = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), k)
    for a, b in links.collect():
        assert 0 < bin((a ^ b) & (2**64 - 1)).count("1") <= k
    found = dict(connected_components(links).collect())
    assert [found.get(v, v) for v in signed] == [signed[g] for g in plain_groups(signed, k)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_groups_of_odd_rows(spark, make_docs):
    base = " ".join(f"word{i}" for i in range(6000))
    near = base.replace("word200 ", "")
    rows = [(5, base, "a"), (3, near, "b"), (9, base.upper(), None), (8, None, "a"), (7, "", "a"), (6, "other text", "a"), (6, "other text", "a"), (None, base, "a")]
    docs = make_docs(rows).withColumnRenamed("lang", "fingerprint").withColumnRenamed("n_chars", "component")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (3, 3), (5, 3), (6, 6), (6, 6), (7, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(make_docs):
    base = " ".join(f"word{i}" for i in range(6000))
    rows = [(5, base, "a"), (3, base.replace("word200 ", ""), "b"), (3, "other", "a"), (3, "other", "a"), (None, "third", "a"), (8, None, "a"), (7, "", "a")]
    kept = simhash.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept) == [(0, "third"), (3, "other"), (3, "word0"), (7, "")]
