"""Merging and encoding against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabml.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "",
    " \n\t ",
    "aaaaaaaaaaa aaaa aaa",
    "Hello, it's  the World!! 123",
    "x<|endoftext|>y <|startoftext|><|endoftext|>",
    "a\xa0b\x1cc \x85 　d",
    "ΑΣ Σ ΌΣΟΣ İstanbul ﬁ é é",
    "日本語テキスト 한국어 \U0001f600‍\U0001f600",
    "word " * 5000 + "z" * 5000,
]


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as file:
        return bpe.WordBpe(file.read()), Tokenizer.from_file(FILE)


def assert_same(both, texts):
    own, library = both
    found = own.encode_batch(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert found.to_pylist() == expected
    assert own.decode_batch(found).to_pylist() == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_fixed_texts(both):
    assert_same(both, TEXTS)


def test_random_texts(both):
    rng = random.Random(1)
    letters = "aab'sSbtedllm 1\n\té́<|>endoftxΣ\xa0!?"
    assert_same(both, ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(4000)])


def test_every_character(both):
    for start in range(1, 0x30000, 0x8000):
        assert_same(both, [chr(c) + "a" for c in range(start, start + 0x8000) if not 0xD800 <= c < 0xE000])


def test_tables_of_odd_rows(both, spark, make_docs):
    rows = [*TEXTS, None, TEXTS[3], TEXTS[3]]
    docs = make_docs(rows).withColumnRenamed("lang", "token_ids").withColumnRenamed("source", "decoded")
    encoded = bpe.encode_documents(docs, FILE)
    found = {r.doc_id: r for r in bpe.decode_documents(encoded, FILE).collect()}
    for n, text in enumerate(rows):
        ids = both[1].encode(text or "", add_special_tokens=False).ids
        assert found[n].token_ids == ids
        assert found[n].decoded == both[1].decode(ids, skip_special_tokens=False)
    assert bpe.decode_documents(bpe.encode_documents(docs.limit(0), FILE), FILE).count() == 0
