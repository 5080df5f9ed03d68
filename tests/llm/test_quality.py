"""Line rules on made-up lines, counts against plain loops, verdicts on labelled documents."""

import os
import random

import pytest

from tabml.llm import quality


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        ("A plain sentence, with a few words in it.", None),
        ("# A heading", None),
        ("NASA", None),
        ("What? No! Really!", None),
        ("Home | News | Sport | Contact us", "navigation"),
        ("one### two$$$ three&&& four***", "punctuation"),
        ("BUY THIS NOW AND SAVE A LOT OF MONEY", "punctuation"),
        ("Copyright (c) 2020 by the authors", "boilerplate"),
        ("Alle Rechte vorbehalten. Nachdruck nur mit Genehmigung des Verlags.", "boilerplate"),
        ("© 2020 Maison d'édition, tous droits réservés", "boilerplate"),
        ("Lea nuestra Política de Privacidad", "boilerplate"),
        ("She started a newsletter about birds and wrote it every week.", None),
        ("In der Datenschutzerklärung fand sie nach langer Suche endlich den Satz, den der Anwalt gemeint hatte.", None),
        ("", None),
    ],
)
def test_line_rules(line, fault):
    assert quality.line_fault(line, len(line.split())) == fault


def plain_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(0, 30))]
        assert quality.repeated_words(words) == plain_repeats(words)


def test_measures_and_verdict():
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"page{i}" for i in range(20))
    found = quality.judge(f"{good}\n\n{menu}\n{good}\n \n \n")
    assert found[:8] == (159, len(good) * 2 - 118 + len(menu) - 38, 19, 1, 120, 39, True, False)
    assert found[8] == f"{good}\n\n{good}\n \n \n"
    assert quality.judge(good + "\n" + menu)[6:8] == (False, True)
    assert quality.judge(good[:360] + "\n" + "\n".join([menu, menu + " | x"]))[7] is False


def test_odd_rows(make_docs):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    docs = make_docs([None, "", "\n\n", long_text, long_text]).withColumnRenamed("lang", "kept")
    found = sorted(quality.judge_documents(docs).collect())
    assert [(r.n_words, r.kept) for r in found] == [(0, False)] * 3 + [(200_000, True)] * 2
    assert [r.clean_text for r in found] == ["", "", "\n\n", long_text, long_text]
    assert quality.judge_documents(docs.limit(0), with_text=False).count() == 0


def test_labelled_documents(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    found = quality.judge_documents(docs, with_text=False).where("not base_failed").join(labels, "doc_id")
    right = found.selectExpr("avg(int(kept = (quality = 1)))").first()[0]
    assert right > 0.97
