"""Counts against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tabml.llm import token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "",
    " ",
    "   \n\n  a   b \n",
    "Hello, it's  the World!! 123\r\n\tend ",
    "<s>x</s> <unk> <0x0A> ▁a▁▁ b▁",
    "日本語テキスト 한국어 \U0001f600‍\U0001f600 \x01\x7f",
    "word " * 5000 + "z" * 5000 + " " * 100,
]


@pytest.fixture(scope="module")
def both():
    with open(FILE, "rb") as file:
        return token_counts.TokenCounter(file.read()), SentencePieceProcessor(model_file=FILE)


def assert_same(both, texts):
    assert both[0].count_batch(texts) == [len(ids) for ids in both[1].encode(texts, num_threads=1)]


def test_fixed_texts(both):
    assert_same(both, TEXTS)


def test_random_texts(both):
    rng = random.Random(2)
    letters = "aabthe inS \n\té<s>/▁é0x1!?日"
    assert_same(both, ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(4000)])


def test_every_character(both):
    for start in range(1, 0x30000, 0x8000):
        assert_same(both, [chr(c) + "a" for c in range(start, start + 0x8000) if not 0xD800 <= c < 0xE000])


def test_whole_token_strings_are_single_tokens(both):
    words = [w for w in both[0].whole if w.startswith(" ") and w.strip()]
    assert len(words) > 10_000
    assert {len(ids) for ids in both[1].encode([w[1:] for w in words])} == {1}


def test_odd_rows(both, make_docs):
    rows = [*TEXTS, None, TEXTS[3], TEXTS[3]]
    docs = make_docs(rows).withColumnRenamed("n_chars", "n_tokens")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, FILE).collect()}
    assert found == {n: (len((t or "").encode()), len(both[1].encode(t or ""))) for n, t in enumerate(rows)}
    assert token_counts.count_tokens(docs.limit(0), FILE).count() == 0
