"""Encoding texts to BPE token ids and decoding them, for tokenizers that drop white space.

Texts are cut at white space, and each task merges the distinct words of a batch
together with the pair index of ``pair_merges``.  The tokenizer file's own
normaliser and splitting rules are applied through the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.llm.batches import slices
from tabml.llm.pair_merges import PairMerges


class WordBpe:
    """A BPE tokenizer with word-end symbols, built from the text of its JSON file."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        suffix = model["end_of_word_suffix"]
        if not suffix or parts["decoder"] or parts["post_processor"]:
            raise ValueError("only tokenizers with word-end symbols and no decoder or post-processor are supported")
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = zip(*merges)
        self._merges = PairMerges(
            np.array([vocab[x] for x in left]),
            np.array([vocab[x] for x in right]),
            np.arange(len(merges)),
            np.array([vocab[x + y] for x, y in merges]),
        )
        letters = _byte_letters()
        self._bytes = np.zeros(max(map(ord, letters)) + 1, np.uint8)
        self._bytes[[ord(c) for c in letters]] = np.arange(256)
        self._inner = np.array([vocab[c] for c in letters])
        self._last = np.array([vocab[c + suffix] for c in letters])
        self._added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._added)) + ")") if self._added else None
        tokens = vocab | self._added
        self.tokens = pa.array(sorted(tokens, key=tokens.get), pa.string())
        if sorted(tokens.values()) != list(range(len(tokens))):
            raise ValueError("the ids must count from 0 without gaps")
        library = Tokenizer.from_str(spec)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        # Whether a run of letters is always one piece, so that most words need no splitting.
        self._letters_whole = len(self._splitter.pre_tokenize_str("abcéñß日本")) == 1

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without ASCII white space, end to end, and the number of ids of each."""
        # Added tokens and other white space are rare; such words are taken one by one.
        odd = [n for n, t in enumerate(texts) if t.split() != [t] or "<" in t and self._cut and self._cut.search(t)]
        plain = np.delete(np.arange(len(texts)), odd)
        words = self._normalizer.normalize_str(" ".join([texts[n] for n in plain] if odd else texts)).split(" ")
        if not len(plain):
            words = []
        whole = np.fromiter(map(str.isalpha, words), bool, len(words)) & self._letters_whole
        units = [w.encode() for w, alone in zip(words, whole) if alone]
        owners = [plain[whole]]
        split = np.flatnonzero(~whole)
        if len(split):
            joined = " ".join([words[n] for n in split])
            found = self._splitter.pre_tokenize_str(joined)
            spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), "<u4") == 32)
            starts = np.array([span[0] for _, span in found], np.int64)
            units += self._unmapped([piece for piece, _ in found])
            owners.append(plain[split[np.searchsorted(spaces, starts)]])
        fixed: dict[int, int] = {}
        for n in odd:
            for part in self._cut.split(texts[n]) if self._cut else [texts[n]]:
                if part in self._added:
                    fixed[len(units)] = self._added[part]
                    pieces = [b" "]  # holds the place of the added token
                else:
                    found = self._splitter.pre_tokenize_str(self._normalizer.normalize_str(part))
                    pieces = self._unmapped([p for p, _ in found])
                units += pieces
                owners.append(np.full(len(pieces), n))
        owner = np.concatenate(owners)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        data = np.frombuffer(b"".join(units), np.uint8)
        symbols = self._inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self._last[data[last]]
        for unit, token in fixed.items():
            symbols[last[unit]] = token
        ids, counts = self._merges.apply(symbols, lengths)
        ids = ids[_slices(np.cumsum(counts) - counts, counts, np.argsort(owner, kind="stable"))]
        return ids.astype(np.int32), np.bincount(owner, counts, len(texts)).astype(np.int64)

    def _unmapped(self, pieces: list[str]) -> list[bytes]:
        """Bytes of pieces that the splitter wrote with one letter for each byte."""
        data = self._bytes[np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")].tobytes()
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Ids of whole texts; equal words are merged once. Nulls count as empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        coded = words.flatten().dictionary_encode()
        ids, counts = self.encode_words(coded.dictionary.to_pylist())
        order = coded.indices.to_numpy()
        ends = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False)))
        offsets = np.append(0, np.cumsum(counts[order]))[ends].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[_slices(np.cumsum(counts) - counts, counts, order)]))

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Tokens of each list's ids, joined by spaces as the file's (absent) decoder leaves them."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(ids.flatten())), " ")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _slices(starts: np.ndarray, counts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Positions of the slices named by ``order``, one after another."""
    sizes = counts[order]
    return np.repeat(starts[order] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row's whole text, without added begin or end tokens.

    The strings of special tokens inside a text become those tokens.  Null and
    empty texts give an empty list; repeated rows give equal lists.  The
    tokenizer file is read once, where the job is defined.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for part in slices(parts):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), tokenizer.encode_batch(part.column(1))], ["doc_id", "token_ids"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the ``decoded`` text to rows of ``doc_id`` and ``token_ids``; null lists count as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = encoded.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for part in slices(parts):
            texts = tokenizer.decode_batch(part.column(1))
            yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(batches, "doc_id long, token_ids array<int>, decoded string")
