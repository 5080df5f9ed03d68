"""All stages in a row on made-up documents, and on odd ones."""

import corpus_pipeline

from tabml.llm import pii


def sentence(n, words=80):
    return " ".join(f"w{n}x{i}" for i in range(words)) + "."


def test_stages(spark, make_docs, tmp_path):
    long_text = sentence(1, 4000)
    junk = " | ".join(f"page{i}" for i in range(80))
    rows = [
        (1, long_text, "a"),
        (2, long_text + "\n" + "home | news | sport | contact", "a"),  # a copy with a menu line
        (3, junk, "a"),
        (4, sentence(4) + " Write to jo.doe@firm.example.com.", "b"),
        (5, None, "b"),
        (6, "", None),
        *[(n, sentence(n), None) for n in range(10, 30)],
    ]
    docs = make_docs(rows)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        if name != "encoding":
            assert docs.columns == corpus_pipeline.COLUMNS
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
    ids = {name: sorted(r.doc_id for r in found) for name, found in seen.items()}
    assert ids["quality"] == [1, 2, 4, *range(10, 30)]
    assert next(r.text for r in seen["quality"] if r.doc_id == 2) == long_text
    assert ids["near_duplicates"] == ids["personal_data"] == [1, 4, *range(10, 30)]
    assert "jo.doe@" not in next(r.text for r in seen["personal_data"] if r.doc_id == 4)
    assert pii.Surrogates(b"x").find(next(r.text for r in seen["personal_data"] if r.doc_id == 4))
    assert ids["mixing"] == ids["encoding"] and ids["mixing"].count(4) == 3
    assert all(r.token_ids for r in seen["encoding"])


def test_run_on_odd_documents(spark, make_docs, tmp_path):
    rows = [(None, sentence(1), None), (None, sentence(1), None), (7, sentence(2), "a"), (7, sentence(3), "a")]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() >= 1
    make_docs(rows).limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
