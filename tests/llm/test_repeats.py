"""Repeated passages against a plain search for every string."""

import hashlib
import random
from collections import Counter

import pytest

from tabml.llm import queries, repeats


def plain_removal(texts, length):
    """Spans and remaining bytes of each text, by counting all strings."""
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(t) + 1) if (i > 0 and gone[i - 1]) != (i < len(t) and gone[i])]
        kept = bytes(b for b, g in zip(t, gone) if not g)
        results.append((list(zip(edges[::2], edges[1::2])), kept))
    return results


def passages(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 6)))
    pool = [" ".join(word() for _ in range(rng.randint(3, 40))) for _ in range(6)]
    texts = []
    for _ in range(40):
        parts = [rng.choice(pool) if rng.random() < 0.5 else " ".join(word() for _ in range(8)) for _ in range(rng.randint(0, 5))]
        text = " ".join(parts)
        if rng.random() < 0.3 and text:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return [*texts, texts[0], texts[1], "ab" * 100, "a" * 150, "", "x"]


@pytest.mark.parametrize("length", [1, 5, 8, 9, 30, 64])
def test_sorted_suffixes_find_equal_strings(length):
    texts = [t.encode() for t in passages(length)]
    mask = repeats.repeated_starts(texts, length)
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = [i + length <= len(t) and counts[t[i : i + length]] > 1 for t in texts for i in range(len(t))]
    assert mask.tolist() == expected


@pytest.mark.parametrize(("seed", "group", "piece"), [(1, 2000, 1 << 20), (2, 0, 1 << 20), (3, 2, 37)])
def test_removal_equals_a_plain_search(spark, make_docs, monkeypatch, seed, group, piece):
    monkeypatch.setattr(repeats, "SORTED_GROUP", group)
    monkeypatch.setattr(repeats, "_PIECE", piece)
    monkeypatch.setattr(repeats, "_SORTED", 200)
    rows = [*passages(seed), None]
    docs = make_docs([(n if n % 9 else None, t, "a") for n, t in enumerate(rows)]).withColumnRenamed("lang", "text_key")
    length = 40
    expected = plain_removal([(t or "").encode() for t in rows], length)
    found = repeats.remove_repeats(docs, length).collect()
    assert sorted((len(k) + sum(b - a for a, b in s), s, k) for s, k in expected) == sorted(
        (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in found
    )
    assert any(s for s, _ in expected) and any(k and not s for s, k in expected)


def test_job_removes_passages_from_400_bytes_on(spark, make_docs, tmp_path):
    """The columns of the job, for copied passages just below, at and above its length."""
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    texts, expected = [], {}
    for size in (399, 400, 500):
        passage = letters(size - 2) + "é"  # the last letter has two bytes
        for left, right in ("<>", "[]"):  # so that the equal part ends with the passage
            before, after = letters(300) + left, right + letters(200)
            kept = (before + after if size >= 400 else before + passage + after).encode()
            expected[len(texts)] = (502 + size, size if size >= 400 else 0, int(size >= 400), hashlib.sha256(kept).hexdigest())
            texts.append(before + passage + after)
    make_docs([*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.repeated_passages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    expected[len(texts)] = (0, 0, 0, hashlib.sha256(b"").hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


def test_job_equals_a_plain_search_of_a_stored_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    plain = plain_removal([(r.text or "").encode() for r in docs], 400)
    expected = {
        r.doc_id: (sum(b - a for a, b in s), len(s), hashlib.sha256(k).hexdigest()) for r, (s, k) in zip(docs, plain)
    }
    found = queries.repeated_passages(spark, small_dir).collect()
    assert {r.doc_id: tuple(r)[2:] for r in found} == expected and any(n for n, _, _ in expected.values())


def test_empty_table(make_docs):
    assert repeats.remove_repeats(make_docs([None]).limit(0)).count() == 0
