"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeated_passages, keep_one_of_near_copies, mix_sources, reject_poor_documents, run
from detectframe.llm.mixing import mix_documents


def test_stages_on_odd_rows(spark):
    """Made-up texts: a near copy goes, a shared passage is cut from the later document, short and null texts go."""
    word = lambda k, i: f"w{k}x{i}"
    long = lambda k, n=200: " ".join(word(k, i) for i in range(n))
    rows = [(1, long(1), "a", 7), (2, long(1) + " end", "a", 7), (3, long(3) + "\n" + long(4, 60), "b", 7), (4, long(5) + " " + long(4, 60), None, 7),
            (5, "short", "a", 7), (6, None, "a", 7), (None, long(6), "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")
    docs = reject_poor_documents(spark, docs, "")
    assert {r.doc_id for r in docs.collect()} == {1, 2, 3, 4, None} and docs.columns == ["doc_id", "text", "source", "kept"]
    docs = keep_one_of_near_copies(spark, docs, "")
    assert {r.doc_id for r in docs.collect()} == {1, 3, 4, None}
    docs = cut_repeated_passages(spark, docs, "")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts == {1: rows[0][1], 3: rows[2][1], 4: long(5), None: rows[6][1]}
    mixed = mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} <= set(texts.values())


def test_cut_keeps_lines_and_drops_remains(spark):
    """Made-up texts: the first passage recurs within lines of the second document, and is all but a few words of the third."""
    words = lambda k, n: [f"w{k}x{i}" for i in range(n)]
    shared, own = " ".join(words(1, 70)), "\n".join(words(2, 60))
    rows = [(1, shared, 1), (2, f"{own}\n{shared}\nlast line\n", 1), (3, f"few words {shared}", 1), (4, shared, 1), (5, "short", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in cut_repeated_passages(spark, docs, "").collect()}
    left = f"{own}\nlast line\n"
    assert got == {i: (t, len(t)) for i, t in [(1, shared), (2, left), (5, "short")]}
    for name, stage in STAGES[:4]:
        assert stage(spark, docs.withColumn("source", F.lit("a")).limit(0), "").count() == 0, name


def test_documents_loaded_twice(spark):
    """Made-up texts: of each document one row stays, also without an id, and always the same one."""
    rows = [(i, " ".join(f"w{k}x{j}" for j in range(60)), source) for k, i in enumerate((1, 2, None)) for source in ("b", "a", "a")]
    got = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), "").collect()
    assert {(r.doc_id, r.text, r.source) for r in got} == {r for r in rows if r[2] == "a"} and len(got) == 3


def test_mix_of_repeated_rows(spark):
    """Made-up texts: a target that ends within many equal rows takes as many of them as fit."""
    rows = [(1, "a b c d e f g h i j", "b")] * 180 + [(None, "k l m n o p q r s t", "b")] * 20 + [(i, "u v w x y z 1 2 3 4", "a") for i in range(5, 105)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = Counter()
    for r in mix_documents(docs).collect():
        wanted[r.doc_id, r.source] += r.times
    got = Counter((r.doc_id, r.source) for r in mix_sources(spark, docs, "").collect())
    assert got == +wanted and 180 < got[1, "b"] < 360


def test_run(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    got = run(spark, sf0001).collect()
    assert len(STAGES) == 5 and got and all(r.n_tokens == len(r.ids) > 0 for r in got)
