"""Toxicity scores from a support vector machine on gapped letter subsequences.

Words are compared by a subsequence string kernel: they are alike if they share
ordered triples of letters, and wide triples count less, so an insult with an
inserted, dropped or separated letter stays close to the plain one.  Training
maps words to their similarity with a few landmark words (the Nystroem method)
and fits a linear machine there.  Only documents are labelled: every sentence of
a clean one counts as clean, and a toxic one is represented by the word that
the machine itself finds worst.  A text's score adds up its three worst words,
since abuse rarely stops at one, while a clean text may hold one word that looks
like an insult.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.batches import slices

#: Letters that a triple may skip make it count less by this factor each.
DECAY = 0.6
#: Power of the kernel: words must share most triples, not just some, to be alike.
POWER = 2
#: How much a text's worst words count for its score, the worst one first.
WORST = np.array([1, 0.5, 0.25])
#: Distances of a triple's second and third letter from its first.
_TRIPLES = [(a, b) for b in range(2, 5) for a in range(1, b)]
_ALPHABET = 64  # a mark for a word's edges, 26 letters, and groups of other letters
_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}  # as written for letters
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_SPACED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
_SENTENCE = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class Training:
    """Bounds and settings of a fit; labels beyond the bounds are left out of it."""

    documents: int = 1500  # labelled documents of either class, the first in an order by hash
    characters: int = 20_000  # longest text among them
    landmarks: int = 256
    clean_words: int = 8_000  # clean words in the first fit; each round adds as many of those scored worst
    rounds: int = 3
    excess: float = 20.0  # how many times as frequent in toxic texts a toxic example is at least
    penalty: float = 0.1  # of a clean word for each of its sentences, of a toxic one times their root


class Landmarks:
    """Words to compare others with: the triples they hold, and how much of each."""

    def __init__(self, words: list[str]):
        rows, numbers, values = _features(words)
        held = np.unique(numbers)
        self._place = np.full(_ALPHABET**3, -1, np.int32)
        self._place[held] = np.arange(len(held))
        self._table = np.zeros((len(held), len(words)), np.float32)
        np.add.at(self._table, (self._place[numbers], rows), values)
        # A word that repeats its triples is longer than its separate triples say.
        self._table /= np.maximum(np.sqrt((self._table**2).sum(0)), 1e-6)

    def similarity(self, words: list[str]) -> np.ndarray:
        """Subsequence kernel of all words with all landmarks, from 0 to 1."""
        result = np.zeros((len(words), self._table.shape[1]), np.float32)
        for at in range(0, len(words), 1000):
            part = words[at : at + 1000]
            rows, numbers, values = _features(part)
            place = self._place[numbers]
            known = place >= 0
            terms = np.zeros((len(part), len(self._table)), np.float32)
            np.add.at(terms, (rows[known], place[known]), values[known].astype(np.float32))
            result[at : at + 1000] = terms @ self._table
        return np.minimum(result, 1, out=result)

    def ceilings(self, weights: np.ndarray) -> np.ndarray:
        """One value per triple, whose sum over a word's triples, squared, its weighted similarities never exceed.

        Leaving out negative weights only raises the weighted sum of squares.  Its
        root is the length of a sum of one vector per triple, so at most the sum
        of their lengths.
        """
        lengths = np.zeros(_ALPHABET**3)
        held = self._place >= 0
        lengths[held] = np.sqrt(self._table**2 @ np.maximum(weights, 0).astype(np.float32))[self._place[held]]
        return lengths


@dataclass(frozen=True)
class Model:
    """Landmarks with their weights, and the line that turns a text's worst words into odds.

    Words below ``floor`` count nothing: as many as ``WORST`` takes can't reach the line.  So
    the kernel is left out for words that provably stay below it, by the
    ``ceilings`` of their triples.
    """

    landmarks: Landmarks
    weights: np.ndarray
    ceilings: np.ndarray
    slope: float
    middle: float
    floor: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """What the machine gives each word, without its offset; minus infinity below ``floor``."""
        able = np.flatnonzero(_total(words, self.ceilings) ** POWER >= self.floor - 1e-3)  # allows for rounding
        scores = np.full(len(words), -np.inf)
        if len(able):
            scores[able] = self.landmarks.similarity([words[n] for n in able]) ** POWER @ self.weights
        scores[scores < self.floor] = -np.inf
        return scores

    def odds(self, reached: np.ndarray) -> np.ndarray:
        """Chance of the toxic label for texts by what their worst words add up to."""
        return 1 / (1 + np.exp(np.clip(-self.slope * (reached - self.middle), -500, 500)))


def _reached(texts: np.ndarray, scores: np.ndarray, floor: float, count: int) -> np.ndarray:
    """For each of ``count`` texts, the sum of its highest word scores from ``floor`` up, weighted by ``WORST``.

    ``texts`` numbers the text of each word.  Words that score the same are taken
    for spellings of one word and count once.
    """
    able = scores >= floor
    pairs = np.unique(np.stack([texts[able], -scores[able].round(4)], axis=1), axis=0)
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    top = place < len(WORST)
    return np.bincount(pairs[top, 0].astype(np.int64), -pairs[top, 1] * WORST[place[top]], count)


def _total(words: list[str], values: np.ndarray) -> np.ndarray:
    """Sum of the values of each word's triples, for words scaled to one length."""
    totals, squares = np.zeros(len(words)), np.full(len(words), 1e-9)
    for rows, numbers, value in _triples(words):
        totals += np.bincount(rows, values[numbers] * value, len(words))
        squares += np.bincount(rows, minlength=len(words)) * value**2
    return totals / np.sqrt(squares)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code of each character: 0 for the line feed between words, -1 for what is skipped."""
    codes = np.full(0x110000, -1, np.int8)
    for c in range(0x30000):
        letter = _DIGITS.get(chr(c), chr(c))
        if "a" <= letter <= "z":
            codes[c] = ord(letter) - 96
        elif letter.isalpha():
            codes[c] = 27 + c % (_ALPHABET - 27)
    codes[10] = 0
    return codes


def _triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each distance pattern: the words its triples are in, the triples' numbers, and their weight.

    Accents are dropped, and so is everything but letters, so "i-d.i*ot" reads "idiot".
    """
    text = unicodedata.normalize("NFKD", "\n" + "\n".join(words).lower().replace("ß", "ss") + "\n")
    codes = _letters()[np.frombuffer(text.encode("utf-32-le"), "<u4")]
    codes = codes[codes >= 0].astype(np.int64)
    word = np.cumsum(codes == 0)
    for a, b in _TRIPLES:
        if len(codes) <= b:
            continue
        inside = word[b - 1 : -1] == word[:-b]  # no edge between the first and the last letter
        at = np.flatnonzero(inside)
        number = (codes[at] * _ALPHABET + codes[at + a]) * _ALPHABET + codes[at + b]
        yield word[at + a] - 1, number, DECAY ** (b - 2)


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, triple and value of all triples, with the values of each word scaled to length 1."""
    found = list(_triples(words)) or [(np.zeros(0, np.int64), np.zeros(0, np.int64), 0.0)]
    rows, numbers = (np.concatenate([f[n] for f in found]) for n in (0, 1))
    values = np.concatenate([np.full(len(f[0]), f[2]) for f in found])
    length = np.sqrt(np.bincount(rows, values**2, len(words)))
    return rows, numbers, values / length[rows]


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps over the rows inside the margin."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3

    def loss(w: np.ndarray) -> float:
        return w @ (ridge @ w) + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2

    now = loss(w)
    for _ in range(50):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        step = np.linalg.solve(ridge + (a * c[:, None]).T @ a, (a * c[:, None]).T @ y[inside]) - w
        # A full step may overshoot where many rows cross the margin.
        while (new := loss(w + step)) > now and np.abs(step).max() > 1e-6:
            step /= 2
        if new > now or np.abs(step).max() < 1e-6:
            break
        w, now = w + step, new
    return w


def fit(texts: list[str], toxic: list[bool], training: Training = Training()) -> Model | None:
    """Fit a model to labelled texts; None unless both labels occur."""
    toxic_texts = {t for t, bad in zip(texts, toxic) if bad}
    clean_texts = {t for t, bad in zip(texts, toxic) if not bad} - toxic_texts
    if not toxic_texts or not clean_texts:
        return None
    # Copied sentences count once, so that a passage in many copies doesn't pass for an insult.
    counts = []
    for group in (toxic_texts, clean_texts):
        sentences = {s for t in sorted(group) for s in _SENTENCE.split(_joined(t).lower())}
        counts.append(Counter(w for s in sorted(sentences) for w in set(s.split())))
    bad, good = counts
    share = sum(good.values()) / max(1, sum(bad.values()))
    # Examples are words far more frequent in toxic texts, even if some clean text quotes them.
    excess = {w: n * share / (good[w] + 0.5) for w, n in bad.items() if n > 1}
    surprise = {w: bad[w] * np.log(x) for w, x in excess.items() if x >= training.excess}
    telling = {w for w in surprise if surprise[w] > 8}
    suspects = sorted(telling, key=lambda w: (-surprise[w], w))
    clean = sorted(good.keys() - telling)
    np.random.default_rng(0).shuffle(clean)
    suspects, some = suspects[: training.landmarks // 2], clean[: 10 * training.clean_words]
    if not suspects:
        return None
    # Suspects with a letter put in are examples too, so that such spellings stay on their side.
    spellings = [(w[:n] + _LETTERS[(7 * n + k) % 26] + w[n:], w) for k, w in enumerate(suspects) for n in range(1, len(w))]
    # Clean words most like the suspects are the ones to tell them from.
    alike = Landmarks(suspects).similarity(some).max(1)
    close = [some[n] for n in np.argsort(-alike, kind="stable")[: training.landmarks - len(suspects)]]
    marks = suspects + close
    landmarks = Landmarks(marks)
    kernel = landmarks.similarity(marks).astype(np.float64) ** POWER
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    solid = values > 1e-4 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])

    place: dict[str, int] = {}
    of = [np.array(sorted({place.setdefault(w, len(place)) for w in _joined(t).lower().split()}), np.int64) for t in texts]
    labels = np.array(toxic, bool)
    distinct = list(place)
    similar = np.zeros((len(distinct), len(kernel)), np.float16)
    for at in range(0, len(distinct), 10_000):
        similar[at : at + 10_000] = landmarks.similarity(distinct[at : at + 10_000]) ** POWER
    scores = np.array([surprise.get(w, 0.0) for w in distinct])
    clean_at = np.array([place[w] for w in some if w in place], np.int64)
    negatives = clean_at[: training.clean_words]
    spelled = landmarks.similarity([s for s, _ in spellings]) ** POWER
    spelled_cost = np.array([bad[w] / (len(w) - 1) for _, w in spellings])
    for _ in range(training.rounds):
        worst = {int(at[np.argmax(scores[at])]) for at in itertools.compress(of, labels) if len(at)}
        positives = np.array(sorted({n for n in worst if distinct[n] in telling} | {place[w] for w in suspects if w in place}))
        x = np.concatenate([spelled, similar[positives], similar[negatives]]).astype(np.float32) @ whiten
        y = np.repeat([1.0, -1.0], [len(spelled) + len(positives), len(negatives)])
        # A clean word in many sentences would raise many false alarms.
        toxic_cost = np.sqrt(np.concatenate([spelled_cost, [bad[distinct[n]] for n in positives]]))
        cost = np.concatenate([toxic_cost, [good[distinct[n]] for n in negatives]])
        weights = (whiten @ _machine(x, y, training.penalty * cost)[:-1]).astype(np.float32)
        scores = np.concatenate([similar[at : at + 10_000] @ weights for at in range(0, len(distinct), 10_000)])
        hardest = clean_at[np.argsort(-scores[clean_at], kind="stable")[: training.clean_words]]
        negatives = np.union1d(negatives, hardest)
    text_of = np.repeat(np.arange(len(of)), [len(at) for at in of])
    slope, floor = 12.0, 0.0
    for _ in range(2):  # the line gives the floor, and without the words below it the line moves a little
        reached = _reached(text_of, scores[np.concatenate(of)], floor, len(of))
        # The score 0.7 lies where the two labels part best, halfway to their next texts.
        clean_below = np.searchsorted(np.sort(reached[~labels]), reached, side="left") / max(1, (~labels).sum())
        toxic_above = 1 - np.searchsorted(np.sort(reached[labels]), reached, side="left") / labels.sum()
        cut = reached[np.lexsort((reached, clean_below * 4 + toxic_above))[-1]]
        below = reached[reached < cut].max(initial=cut - 0.2)
        middle = float((cut + below) / 2 - np.log(7 / 3) / slope)
        floor = floor or max(middle, 0.1) / WORST.sum()
    return Model(landmarks, weights, landmarks.ceilings(weights), slope, middle, floor)


def _joined(text: str) -> str:
    """Write words whose letters stand apart ("i d i o t") in one."""
    return _SPACED.sub(lambda m: m[0].replace(" ", ""), text)


def train(
    docs: DataFrame,
    labels: DataFrame,
    training: Training = Training(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Model | None:
    """Fit a model to a bounded sample of labelled documents.

    ``labels`` names documents by ``id_col`` and marks toxic ones with 1.  Null
    labels and texts are ignored; an id with both labels counts as toxic.
    """
    known = (
        labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    order = F.xxhash64("doc_id")
    sample = [known.where(F.col("toxic") == n).orderBy(order, "doc_id").limit(training.documents) for n in (0, 1)]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = (
        texts.where(F.length("text").between(1, training.characters))
        .join(F.broadcast(sample[0].union(sample[1])), "doc_id")  # at most twice training.documents rows
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .orderBy("doc_id")
        .collect()
    )
    return fit([r.text for r in rows], [r.toxic == 1 for r in rows], training)


def score_documents(
    docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every row's whole text, from its worst words.

    Null and empty texts score lowest; all texts score 0 if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            scores = _score(part.column(1), shared.value) if shared.value else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batches, "doc_id long, score double")


def _score(texts: pa.Array, model: Model) -> np.ndarray:
    texts = pc.fill_null(texts, "")
    spaced = pc.match_substring_regex(texts, r"(^|\s)[\pL\d]( [\pL\d]){3}")
    if pc.any(spaced).as_py():
        texts = pa.array([_joined(t) if s else t for t, s in zip(texts.to_pylist(), spaced.to_pylist())])
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    scores = model.word_scores(coded.dictionary.to_pylist())
    text_of = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    return model.odds(_reached(text_of, scores[coded.indices.to_numpy()], model.floor, len(words)))
