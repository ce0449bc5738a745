"""The cleaning pipeline from a table of documents to training sequences."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ty", "ve", "zo") for b in ("r", "nd", "st", "l", "m", "sk")]


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, tmp_path):
    """Texts and the credential are made up for the test."""
    rng = random.Random(2)
    texts = ["\n".join(" ".join(rng.choices(WORDS, k=20)) for _ in range(5)) for _ in range(12)]
    texts[4] += "\npassword = 'abcdefgh1'"
    rows = [(i, t, "host", 7, "own") for i, t in enumerate([*texts, texts[3], "too short", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, removed_lines string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "removed_lines"]
    left = {r.doc_id: r for r in docs.collect()}
    assert set(range(12)) <= set(left) <= {*range(12), 12}  # the copy lost its lines to document 3
    assert all(left[i].text == texts[i] for i in range(12) if i != 4)
    assert left[4].text == texts[4].replace("password = 'abcdefgh1", "[secret]")
    assert all(r.removed_lines == "own" and r.n_chars == len(r.text) for r in left.values())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(left)
