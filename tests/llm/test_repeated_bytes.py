"""Aligned and repeated strings against a search of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from detectframe.llm.aligned import repeated_starts
from detectframe.llm.repeated_bytes import remove_repeated_bytes, repeated_strings


def test_aligned_strings():
    """Made-up strings over two letters, in groups, with ragged starts and ends."""
    rng = random.Random(1)
    for _ in range(200):
        n, window = rng.randrange(1, 14), rng.randrange(1, 6)
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 16))) for _ in range(n)]
        shift, group = [rng.randrange(len(s)) for s in strings], [rng.randrange(3) for _ in strings]
        places = Counter((g, i - k, s[i: i + window]) for s, k, g in zip(strings, shift, group) for i in range(len(s) - window + 1))
        want = [i + window <= len(s) and places[g, i - k, s[i: i + window]] > 1 for s, k, g in zip(strings, shift, group) for i in range(len(s))]
        got = repeated_starts(np.frombuffer(b"".join(strings), np.uint8), np.cumsum([0, *map(len, strings)]), np.array(shift), np.array(group), window)
        assert got.tolist() == want


def brute(texts, window):
    data = [(t or "").encode() for t in texts]
    places = Counter(t[i: i + window] for t in data for i in range(len(t) - window + 1))
    out = {}
    for text, t in zip(texts, data):
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - window + 1):
            if places[t[i: i + window]] > 1:
                gone[i: i + window] = b"\1" * window
        out[text] = (len(t), sum(gone), sum(a == 0 and b == 1 for a, b in zip(b"\0" + gone, gone)), bytes(c for c, g in zip(t, gone) if not g))
    return out


def test_matches_brute_force(spark):
    """Made-up texts that share pieces, repeat themselves, or are copies, nulls and blanks."""
    rng = random.Random(4)
    piece = lambda n: "".join(rng.choice("abcdé 各") for _ in range(n))
    pool = [piece(rng.choice([60, 100, 300])) for _ in range(10)]
    texts = []
    for _ in range(120):
        text = piece(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            p = rng.choice(pool)
            a = rng.randrange(len(p))
            text = text + p[a: a + rng.randrange(20, 200)] + piece(rng.randrange(30))
        texts.append(text)
    texts += [None, "", "ha" * 400, "x" * 63, "x" * 64, "y" * 65, pool[0] * 3, texts[5], texts[5], piece(5000)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[7], 2), (None, piece(90), 2), (3, texts[3], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, phrase int").repartition(4)
    for window in (64, 100):
        want = brute([t for _, t, _ in rows], window)
        got = remove_repeated_bytes(df, window).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) == want[r.row.text], r.row
    assert remove_repeated_bytes(df.limit(0)).count() == 0


def test_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want = brute(list(texts.values()), 400)
    for r in repeated_strings(spark, sf0001).collect():
        n, gone, spans, kept = want[texts[r.doc_id]]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n, gone, spans, hashlib.sha256(kept).hexdigest())
