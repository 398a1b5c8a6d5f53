"""Repeated passages against a brute-force search of every window."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from detectframe.llm.passages import letters_of, remove_repeated_passages, repeated_passages, without
from detectframe.llm.rolling import Words


def brute(rows, window):
    """{(doc_id, text): (words, removed, kept text)} by looking up every window."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            w = tuple(words[i: i + window])
            first[w] = min(first.get(w, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if first[tuple(words[i: i + window])] < doc_id:
                gone.update(range(i, i + window))
        out[doc_id, text] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def odd_rows(seed=3):
    """Made-up word soups that share runs of words, with copies, nulls, repeats and odd spaces."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(40)] + ["é", "|", "the", "the"]
    pool = [[rng.choice(vocabulary) for _ in range(rng.choice([18, 30, 60, 200]))] for _ in range(12)]
    rows = []
    for i in range(150):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            p = rng.choice(pool)
            a = rng.randrange(len(p))
            at = rng.randrange(len(words) + 1)
            words[at:at] = p[a: a + rng.randrange(10, 120)]
        rows.append((i, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words)))
    rows += [(200, rows[7][1]), (201, rows[7][1]), (202, ""), (203, None), (204, " \n"), (None, rows[7][1]), (None, None),
             (205, "the " * 500), (206, "the " * 300), rows[9], rows[9], (9, rows[8][1]), (207, " ".join(["x"] * 50))]
    return rows


def test_matches_brute_force(spark):
    rows = odd_rows()
    for window in (16, 20, 50):
        df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, phrase int, places string").repartition(5)
        got = remove_repeated_passages(df, window).collect()
        want = brute(rows, window)
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_words, r.n_removed, r.kept_text) == want[r.row.doc_id, r.row.text], r.row
            assert r.row.phrase == 1 and r.row.places == "x"


def test_phrases_with_equal_letters(spark):
    """The two words look alike to an automaton, so their phrases do too."""
    passage = [f"v{i}" for i in range(50)]
    one, other = ([*passage[:25], x, *passage[26:]] for x in ("q529", "q682"))
    assert letters_of(Words(pa.array(["q529"])).hashes) == letters_of(Words(pa.array(["q682"])).hashes)
    rows = [(1, " ".join(one)), (2, " ".join(other)), (3, " ".join([*one, "between", *other]))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.row.doc_id: r.n_removed for r in got} == {1: 0, 2: 0, 3: 100}


def test_space_stays_around_a_cut():
    assert without(b" a  b\nc d\n\ne", [False, True, True, False, False]) == b" a  d\n\ne"
    assert without(b"a b\n", [True, False]) == b"b\n" and without(b"a b", [False, True]) == b"a" and without(b"a", [True]) == b""


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0


def test_stored_documents(spark, sf0001):
    got = repeated_passages(spark, sf0001).collect()
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = {i: v for (i, _), v in brute(rows, 50).items()}
    assert len(got) == len(rows) and any(r.n_removed for r in got)
    for r in got:
        n, gone, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(kept.encode()).hexdigest())
