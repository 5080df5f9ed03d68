"""The kernel against a plain one, and held-out accuracy on labelled documents."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tabml.llm import toxicity


def plain_kernel(a, b):
    """Likeness of word ``a`` to landmark ``b``: their shared letter triples, over both lengths, at most 1."""

    def triples(word):
        marked = "\n" + word + "\n"
        for i, j, k in combinations(range(len(marked)), 3):
            if k - i <= 4:
                yield marked[i] + marked[j] + marked[k], toxicity.DECAY ** (k - i - 2)

    own, other = list(triples(a)), Counter()
    for triple, value in triples(b):
        other[triple] += value
    shared = sum(value * other[triple] for triple, value in own)
    return min(1, shared / sum(v * v for _, v in own) ** 0.5 / sum(v * v for v in other.values()) ** 0.5)


def test_kernel_equals_a_plain_one():
    words = ["idiot", "idiiot", "edition", "ab", "a", "trash", "thrash", "lalala"]
    landmarks = ["idiot", "trash", "nation"]
    found = toxicity.Landmarks(landmarks).similarity(words)
    expected = [[plain_kernel(w, m) for m in landmarks] for w in words]
    np.testing.assert_allclose(found, expected, rtol=1e-4, atol=1e-6)


def test_repetitive_strings_do_not_spoil_a_fit():
    # Made-up texts; a string that repeats itself used to outweigh all other landmarks.
    clean = [f"word{n} stands here beside paper and stone {'ab' * 400}" for n in range(60)]
    bad = [f"word{n} stands here beside an idiot" for n in range(60)]
    model = toxicity.fit(clean + bad, [False] * 60 + [True] * 60)
    assert model.odds(model.word_scores(["idiot"]))[0] > 0.7 > model.odds(model.word_scores(["ab" * 400]))[0]


def test_words_that_clean_texts_quote_stay_examples():
    # Made-up texts; one clean text quotes the only insult.
    clean = [f"word{n} stands here beside paper and stone" for n in range(60)] + ["she said idiot and left"]
    bad = [f"word{n} stands here beside an idiot" for n in range(60)]
    model = toxicity.fit(clean + bad, [False] * 61 + [True] * 60)
    assert model.odds(model.word_scores(["idiot"]))[0] >= 0.7


def test_a_text_adds_up_its_worst_words():
    # The first text repeats a word, the second has none, the third only one below the floor.
    texts, scores = np.array([0, 0, 0, 0, 0, 2]), np.array([3.0, 5.0, 5.0, 4.0, -np.inf, 0.5])
    assert toxicity._reached(texts, scores, 1.0, 3).tolist() == [5 + 4 / 2 + 3 / 4, 0, 0]


@pytest.fixture(scope="module")
def model():
    # Made-up texts: common words, and in half of them one insult.
    rng = random.Random(1)
    common = "the a of and river stone green walking letter houses summer edition stand motor paper".split()
    insults = ["idiot", "moron", "scum", "loser"]
    texts, labels = [], []
    for n in range(300):
        words = rng.choices(common, k=30)
        if n % 2:
            words[rng.randrange(30)] = rng.choice(insults)
        texts.append(" ".join(words) + ".")
        labels.append(bool(n % 2))
    return toxicity.fit(texts, labels)


def test_odd_spellings_score_like_the_plain_word(spark, model, make_docs):
    # Insults with letters doubled, set apart, replaced by digits or marked.
    bad = ["you idiot", "an i-d-i-o-t", "what an i d i o t", "1diot!", "idiiot", "MORON", "the s.c.u.m and " + "paper " * 9000]
    good = ["the green edition", "river stone", "", None, "\n", "123 456 $$$"]
    docs = make_docs([*bad, *good, bad[0]]).withColumnRenamed("lang", "score")
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    assert min(found[n] for n in range(len(bad))) >= 0.7
    assert max(found[n] for n in range(len(bad), len(bad) + len(good))) < 0.5
    assert found[len(bad) + len(good)] == found[0]


def test_only_words_below_the_floor_skip_the_kernel(model):
    rng = random.Random(2)
    words = ["".join(rng.choices("idotmrnscule", k=rng.randrange(1, 9))) for _ in range(5000)]
    words += [w[:n] + "x" + w[n:] for w in ("idiot", "moron", "scum", "loser") for n in range(len(w))]
    full = model.landmarks.similarity(words) ** toxicity.POWER @ model.weights
    expected = np.where(full < model.floor, -np.inf, full)
    np.testing.assert_allclose(model.word_scores(words), expected, rtol=1e-4)
    assert np.isfinite(expected).any()


def test_without_both_labels_there_is_no_model(spark, make_docs):
    docs = make_docs(["some text", None])
    labels = spark.createDataFrame([(0, 0), (1, None), (None, 1)], "doc_id long, toxic int")
    none = toxicity.train(docs, labels)
    assert none is None
    assert [r.score for r in toxicity.score_documents(docs, none).collect()] == [0, 0]
    assert toxicity.score_documents(docs.limit(0), none).count() == 0


def test_held_out_english_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where("doc_id % 2 = 0"))
    held = docs.where("lang = 'en'").join(labels.where("doc_id % 2 = 1"), "doc_id")
    scores = toxicity.score_documents(held, model).join(labels, "doc_id").collect()
    caught = [r.score >= 0.7 for r in scores if r.toxic]
    wrong = [r.score >= 0.7 for r in scores if not r.toxic]
    assert sum(caught) > 0.85 * len(caught) and sum(wrong) < 0.05 * len(wrong)
