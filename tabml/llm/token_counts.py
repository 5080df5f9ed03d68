"""Token counts of texts for SentencePiece BPE models, without encoding most words.

Which vocabulary strings encode alone as one token is worked out once from the
model.  Texts are cut where no token can cross, pieces found among those strings
count as one, and only the rest is merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tabml.llm.batches import slices
from tabml.llm.pair_merges import PairMerges

_SPACE = "▁"  # how the model writes a space
_NORMAL = 1  # type of the pieces that text merges into


class TokenCounter:
    """Counts the tokens of texts as the model's own encoder does."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto.FromString(model)
        normalizer, trainer = proto.normalizer_spec, proto.trainer_spec
        pieces = [p.piece for p in proto.pieces if p.type == _NORMAL]
        if (
            trainer.model_type != model_format.TrainerSpec.BPE
            or not trainer.byte_fallback
            or normalizer.name != "identity"
            or normalizer.remove_extra_whitespaces
            or {p.type for p in proto.pieces} & {4, 5}
            or any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces)
        ):
            raise ValueError("only BPE models with byte fallback, plain text and spaces before words are supported")
        self._prefix = " " * normalizer.add_dummy_prefix
        scores = [p.score for p in proto.pieces if p.type == _NORMAL]
        order = np.argsort(-np.array(scores), kind="stable")
        ids = {pieces[i]: rank for rank, i in enumerate(order)}
        pairs = [
            (ids[p[:cut]], ids[p[cut:]], n)
            for p, n in ids.items()
            for cut in range(1, len(p))
            if p[:cut] in ids and p[cut:] in ids
        ]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self._merges = PairMerges(left, right, merged, merged)
        self._symbols = np.full(0x110000, -1, np.int32)
        for piece, n in ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = n
        counts = self._merge(list(ids))
        #: Vocabulary strings, spaces written plainly, that encode alone as one token.
        self.whole = {p.replace(_SPACE, " ") for p, n in zip(ids, counts.tolist()) if n == 1}

    def _merge(self, pieces: list[str]) -> np.ndarray:
        """Number of tokens of each piece, by merging."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).replace(" ", _SPACE).encode("utf-32-le"), "<u4").astype(np.int64)
        symbols = self._symbols[codes].astype(np.int64)
        # A character outside the vocabulary never merges and becomes one token for each of its bytes.
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        symbols = np.where(symbols < 0, -size, symbols)
        left, counts = self._merges.apply(symbols, lengths)
        totals = np.concatenate([[0], np.cumsum(np.where(left < 0, -left, 1))])
        ends = np.cumsum(counts)
        return totals[ends] - totals[ends - counts]

    def count_batch(self, texts: list[str]) -> list[int]:
        """Number of tokens of each whole text."""
        cut = _PIECES.findall
        # The model can't tell its own space mark in a text from a space.
        words = [cut(self._prefix + t.replace(_SPACE, " ")) if t else [] for t in texts]
        number = dict.fromkeys(chain.from_iterable(words), 1)
        rest = [w for w in number if w not in self.whole]
        number.update(zip(rest, self._merge(rest).tolist()))
        return [sum(map(number.__getitem__, w)) for w in words]


#: Spaces with the word after them, single line feeds, and spaces before a line feed or the end.
_PIECES = re.compile(r" *[^ \n]+|\n| +")


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    No begin or end token is counted, and the strings of special tokens count as
    ordinary text.  Null and empty texts count 0; repeated rows count alike.  The
    model file is read once, where the job is defined.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for part in slices(parts, 2):
            counts = counter.count_batch([t or "" for t in part.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    return rows.mapInArrow(batches, "doc_id long, n_bytes long, n_tokens long")
