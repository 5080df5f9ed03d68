"""The audit against plain counting with whole numbers of any size."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabml.llm import divergence, queries

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "lang string, source string, text string, word string"


def plain_audit(rows, min_docs=3, top=200):
    docs, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        docs[lang or ""].update(set(words))
        counts[lang or ""][source or ""].update(words)
    found = set()
    for lang, groups in counts.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        own = {source: shares(count) for source, count in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for source, p in own.items():
            pairs = {o: sum((p[w] - q[w]) ** 2 // q[w] for w in kept) for o, q in own.items() if o != source}
            terms = {w: (p[w] - whole[w]) ** 2 // whole[w] for w in kept if groups[source][w] and p[w] > whole[w]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                found |= {(lang, source, part, item, values[item], n + 1) for n, item in enumerate(order)}
    return found


def test_random_documents_equal_plain_counts(spark):
    rng = random.Random(2)
    words = ["the", "The", "été", "x1y", "naïve", "ÉTÉ", "a-b", " ", "日本", "zig", "zag"] + [f"w{chr(97 + n)}" for n in range(20)]
    rows = [
        (rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", "c", None]), " ".join(rng.choices(words, k=rng.randint(0, 12))))
        for _ in range(300)
    ]
    # Texts that meet without a space between, empty and null ones, and groups without words.
    rows += [("en", "a", "end"), ("en", "a", "start"), ("en", "empty", ""), ("en", "null", None), ("xx", "a", "1 2"), ("xx", "b", "rare")]
    docs = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    found = divergence.source_divergence(docs, top=5)
    assert {tuple(r) for r in found.collect()} == plain_audit(rows, top=5)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_pair_of_lists_equals_a_loop(seed):
    rng = np.random.default_rng(seed)
    size = 50

    def side():
        ids = np.sort(rng.choice(size, rng.integers(0, size), replace=False)).astype(np.int32)
        return ids, rng.integers(1, 10**9, len(ids)).astype(np.int32), int(rng.integers(1, 1000))

    a, b = side(), side()
    p, q = ([dict(zip(ids.tolist(), shares.tolist())).get(n, none) for n in range(size)] for ids, shares, none in (a, b))
    expected = tuple(sum((x - y) ** 2 // y for x, y in zip(*both)) for both in ((p, q), (q, p)))
    assert divergence.compare(a, b, size) == expected


def test_job_over_a_stored_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "source", "text").collect()
    found = queries.source_divergence_audit(spark, small_dir)
    assert found.dtypes == [
        ("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")
    ]
    assert {tuple(r) for r in found.collect()} == plain_audit(map(tuple, rows))
