"""Near-duplicate groups against all pairs of sets."""

from __future__ import annotations

import random
import re

from detectframe.llm.components import connected_components
from detectframe.llm.near_duplicates import near_duplicate_groups, near_duplicates


def shingles(text, n):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    return frozenset(tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute(rows, n):
    sets, parent = {}, {i: i for i, _ in rows if i is not None}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in rows:
        if i is not None:
            sets.setdefault((i, shingles(text, n)), None)
    pairs = list(sets)
    for k, (i, a) in enumerate(pairs):
        for j, b in pairs[:k]:
            if a and b and 5 * len(a & b) >= 4 * len(a | b):
                x, y = sorted((find(i), find(j)))
                parent[y] = x
    return {i: find(i) for i in parent}


def check(got, rows, n):
    want = brute(rows, n)
    assert len(got) == len(rows)
    sizes = {(i, len(shingles(t, n))) for i, t in rows}
    for r in got:
        assert (r.doc_id, r.n_shingles) in sizes
        assert r.component_id == want.get(r.doc_id) and r.kept == (r.doc_id == r.component_id), r


def test_matches_all_pairs(spark):
    """Made-up texts: families of edited copies, some near the limit, with copies in other case, nulls and repeats."""
    rng = random.Random(9)
    word = lambda: "w%d" % rng.randrange(5000)
    rows = []
    for family in range(25):
        base = [word() for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(rng.choice([1, 2, 8, 20])):
            edited = [word() if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append((len(rows), rng.choice([" ", "\n"]).join(edited)))
    rows += [(900, None), (901, ""), (902, "One"), (903, "one "), (904, rows[0][1].upper()), (None, rows[0][1]), (None, None), rows[4], (5, "other text")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int").repartition(4)
    check(near_duplicate_groups(df, 2).collect(), rows, 2)
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_large_group_in_blocks(spark, monkeypatch):
    """A made-up group of 60 variants over blocks of 16 gives one component."""
    monkeypatch.setattr("detectframe.llm.near_duplicates.BLOCK_DOCUMENTS", 16)
    base = ["b%d" % i for i in range(100)]
    rows = [(i, " ".join(base[:i] + ["x%d" % i] + base[i + 1:])) for i in range(60)]
    check(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect(), rows, 2)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(300, 200), (200, 250), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(101), 0), 300: 200, 200: 200, 250: 200}


def test_stored_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    check(near_duplicates(spark, sf001).collect(), rows, 2)
