"""Spans against Python's regular expressions, on made-up credentials."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tabml.llm import secrets

PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def plain_spans(text):
    found = [
        (m.start(), n, m.end(), kind)
        for n, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def spans(docs):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}


def test_known_forms_equal_a_plain_search(make_docs):
    rng = random.Random(6)
    parts = ["password", "Token", "API_KEY", "secret", "=", ": ", '"', "'", " ", "é\U0001f600", "\n", "abc", "12345f", "AKIA", "0123456789ABCDEF", "deadbeef" * 3, "s=x.y-z"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "", "token=abc password=token: abcdefg", "ſecret=abcdefgh", "AKIA" + "A" * 15, "a" * 100_000, "token=abcdef " * 5_000]
    found = spans(make_docs(texts).withColumnRenamed("lang", "kind").withColumnRenamed("source", "start"))
    for n, text in enumerate(texts):
        assert [s for s in found[n] if s[0] != "random"] == plain_spans(text), text


def test_random_strings_are_told_from_names(spark, make_docs):
    rng = random.Random(7)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(letters, k=rng.choice([24, 32, 40, 64]))) for _ in range(200)]
    names = [
        "kkkkkkkkkkkkkkkkkkkk1111111111",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "enkeitlichenzuverschen",
        "99999999999999999999999",
        "version-2-2-2-2-2-2-2-2-2-2-2-2-2-2-2-2",
        "ABABABABABAB12ABABABABABAB12ABABAB",
    ] * 30
    found = spans(make_docs([f"see {k} there" for k in keys] + [f"see {n} there" for n in names]))
    caught = sum(found[n] == [("random", 4, 4 + len(k))] for n, k in enumerate(keys))
    assert caught > 0.85 * len(keys)
    assert not any(found[n + len(keys)] for n in range(len(names)))


def test_normal_tail(spark):
    z = spark.createDataFrame([(0.0,), (1.0,), (-1.96,), (3.0,)], "z double")
    found = [r[0] for r in z.select(secrets._upper_tail(F.col("z"))).collect()]
    assert found == pytest.approx([1, 0.317311, 0.049996, 0.0026998], abs=1e-6)


def test_no_python_in_the_plan(make_docs):
    plan = secrets.find_secrets(make_docs(["x"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(make_docs):
    assert secrets.find_secrets(make_docs(["x"]).limit(0)).count() == 0
