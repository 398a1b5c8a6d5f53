"""Quality rules and source mixing against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from detectframe.llm.mixing import mix_documents, source_mix
from detectframe.llm.quality import document_quality, judge_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i: i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def odd_documents():
    """Made-up rows: nulls, blanks, repeats, a very long text, astral characters."""
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a b c a b c", "a a a a", "x\nx\n x\n\n\nx", "😀 é#|* <b>", "one", "a b", "q " * 3000]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(120))) for _ in range(40)]
    rows = [(i, t, "s%d" % (i % 4) if i % 9 else None, "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, "null id", "s1", "y", 2), (3, "other text", "s2", "z", 3)]


def test_counts_and_base_rules(spark):
    rows = odd_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, host string, n_words int")
    got = judge_documents(df).collect()
    assert Counter((r.doc_id, *(r[f] for f in FIELDS)) for r in got) == Counter((r[0], *counts(r[1])) for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_bad_host_takes_its_documents_along(spark):
    """A made-up host of mostly short texts is rejected whole; a small host is drawn towards the others."""
    rng = random.Random(1)
    good = lambda i: " ".join("w%d" % rng.randrange(10**6) for _ in range(60))
    rows = [(i, good(i), "good%d" % (i % 20)) for i in range(400)]
    rows += [(1000 + i, "too short" if i % 10 else good(i), "bad") for i in range(200)]
    rows += [(2000, good(0), "tiny"), (2001, "too short", "tiny")]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept for i in range(400)) and got[2000].kept and not got[2001].kept
    assert not any(got[1000 + i].kept for i in range(200)) and not got[1000].base_failed


def test_stored_documents_quality(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = document_quality(spark, sf0001).collect()
    assert len(got) == len(texts)
    for r in got:
        assert tuple(r[f] for f in FIELDS) == counts(texts[r.doc_id])
        assert r.kept != r.base_failed      # every source here is sound


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare by weight, round by round, until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in order}
        over = {s for s in order if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def check_mix(rows, texts):
    by = defaultdict(list)
    for r in rows:
        by[r.source if "source" in r else texts[r.doc_id][1]].append(r)
    sizes = {s: sum(r.size for r in group) for s, group in by.items()}
    want = targets(sizes)
    for s, group in by.items():
        taken, largest = sum(r.taken for r in group), max(r.size for r in group)
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(want[s]) for r in group)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in group)
        assert abs(taken - want[s]) <= largest


def test_mix_meets_targets(spark):
    rows = odd_documents()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, key string, size int")
    got = mix_documents(df).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((r[0], r[2], counts(r[1])[0]) for r in rows)
    check_mix(got, None)
    again = mix_documents(df.repartition(7)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_mix_of_stored_documents(spark, sf001):
    texts = {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    check_mix(source_mix(spark, sf001).collect(), texts)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_documents(df).count() == 0 and mix_documents(df).count() == 0
