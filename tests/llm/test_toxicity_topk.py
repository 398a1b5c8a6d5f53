"""Toxicity by held-out accuracy; top-k search against all scores."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa

from detectframe.llm.toxicity import LENGTHS, Model, cross_validated, document_toxicity, labelled_examples, ngrams, score_toxicity, train
from detectframe.llm import topk
from detectframe.llm.topk import nearest_embeddings, scaled_integers, top_k


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = document_toxicity(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [(labels[r.doc_id], r.score) for r in got if r.held_out and r.doc_id in labels]
    toxic, other = [s for t, s in held if t == 1], [s for t, s in held if t == 0]
    ranked = sum((a > b) + (a == b) / 2 for a in toxic for b in other) / (len(toxic) * len(other))
    assert ranked > 0.9, ranked


def test_odd_texts_and_labels(spark):
    """Made-up texts: 'zorgblat' stands for an insult."""
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(20))
    docs = [(i, plain() + (" Zorgblat!" if i % 3 == 0 else ""), "x") for i in range(300)] + [(1000, None, "x"), (1001, "", "x"), (None, "zorgblat", "x"), (0, "a", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(5, None), (None, 1), (7, 9)], "doc_id long, toxic int")
    got = score_toxicity(df, train(labelled_examples(df, labels))).collect()
    assert len(got) == len(docs)
    assert all((r.score > 0.5) == (r.doc_id % 3 == 0) for r in got if r.doc_id is not None and 0 < r.doc_id < 300)
    assert all(0 <= r.score < 0.5 for r in got if r.doc_id in (1000, 1001))
    assert score_toxicity(df.limit(0), train(labelled_examples(df.limit(0), labels))).count() == 0
    for some in (labels.limit(0), labels.where("toxic = 0")):
        assert all(r.score < 0.5 for r in score_toxicity(df, train(labelled_examples(df, some))).collect())


def test_scores_match_plain_ngrams():
    """Scores equal a sum over the distinct character n-grams of each text, also where characters take several bytes."""
    texts = ["Äpfel und Öl", "", None, "ab", "äöüß", "naïve 日本語テスト naïve", "x" * 50, "😀😀😀😀 grin", "NAÏVE Text", "long text é " * 120_000]
    hashed = lambda gram: next(int(g[0]) for n, (_, g) in zip(LENGTHS, ngrams(pa.array([gram]))) if n == len(gram))
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    held = [{hashed(g) for g in {t[i: i + n] for n in LENGTHS for i in range(len(t) - n + 1)}} for t in map(lower, texts)]
    grams = np.array(sorted(set().union(*held))[::2], np.int64)
    weights = np.random.default_rng(2).normal(0, .3, len(grams)).astype(np.float32)
    known = dict(zip(grams.tolist(), weights.astype(float)))
    wanted = [1 / (1 + math.exp(.5 - sum(known.get(g, 0) for g in h))) for h in held]
    np.testing.assert_allclose(Model(grams, weights, -.5).scores(pa.array(texts)), wanted, rtol=1e-5)


def test_cross_validation(spark):
    """Made-up texts: 'zorgblat' stands for an insult."""
    docs = [(i, f"some plain words {i * i} " + "zorgblat" * (i % 3 == 0), int(i % 3 == 0)) for i in range(90)]
    good, blind = cross_validated(spark.createDataFrame(docs, "doc_id long, text string, toxic int"), [{}, {"regularization": 1e6}], folds=2)
    assert good["caught"] == 1 and good["blamed"] == 0 and good["area"] == 1
    assert blind["regularization"] == 1e6 and blind["caught"] - blind["blamed"] < 1


def brute(rows, wanted, k):
    ints = {}
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v in usable:
        if wanted(i):
            ints[i] = min(ints.get(i, v), v)
    out = set()
    for q, v in ints.items():
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)[:k]
        out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)}
    return out


def test_top_k_matches_all_scores(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 5) for _ in range(24)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)] + [(2000, None), (2010, [None] * 24), (2020, [float("nan")] * 24), (2030, [float("inf")] * 24),
                                                          (2040, []), (2050, [0.0] * 24), (2060, [1.5] * 3), (None, [1.0] * 24), (2070, [1000.0] * 30)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, length int")
    vectors = scaled_integers(df)
    for k in (1, 10, 2000):
        got = top_k(vectors, vectors.where("vec_id % 10 = 0"), k).collect()
        assert {tuple(r) for r in got} == brute(rows, lambda i: i % 10 == 0, k)
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_with_many_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    rng = random.Random(9)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 7) for _ in range(8)]) for i in range(300)]
    vectors = scaled_integers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in top_k(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()} == brute(rows, lambda i: i % 10 == 0, 5)


def test_stored_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, sf001).collect()} == brute(rows, lambda i: i % 100 == 0, 10)
