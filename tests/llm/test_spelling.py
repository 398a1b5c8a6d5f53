"""Spelling variants against all pairs of words, and word counts against a regular expression."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from detectframe.llm.spelling import document_spelling, follow_forms, spelling_variants, word_counts


def edits(word, alphabet):
    """Every word one letter away."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in alphabet)


def plain_variants(counts, min_length=5, min_count=3):
    """The same result word by word, from sets of edited words."""
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    alphabet = sorted({c for w in counts for c in w})
    form, out = {}, {}
    for word, n in counts.items():
        near = {x for x in edits(word, alphabet) if x in counts and x != word}
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        out[word] = [form[word], None, n, len(near), counts[best] if form[word] else None]
    for word in out:
        root = word
        while form[root]:
            root = form[root]
        out[word][1] = root
    return {w: tuple(x) for w, x in out.items()}


def found(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def plain_counts(docs, noise):
    total = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if doc_id is not None and h % noise == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1:]
            total[word] += 1
    return total


@pytest.mark.parametrize("seed", range(3))
def test_equals_all_pairs(spark, seed):
    rng = random.Random(seed)
    # Few letters, so that runs of equal letters and ties are common.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(3, 8))): rng.choice([1, 2, 3, 3, 5, 6, 12, 24, 50]) for _ in range(400)}
    df = spark.createDataFrame([*words.items()], "word string, n long")
    assert found(spelling_variants(df)) == plain_variants(words)


def test_forms_lead_to_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(21)]
    assert {r.root for r in follow_forms(spark.createDataFrame(chain, "word string, form string")).collect()} == {"w21"}


def test_counts_words_of_odd_texts(spark):
    docs = [(1, None), (2, ""), (None, "Über-ÜBER x×y É"), (3, "don't stop123go Āb ß\nAAA aaa"), (3, "don't stop123go Āb ß\nAAA aaa"), (4, "long " * 300_000)]
    docs += [(i, "colour color Colour grey") for i in range(5, 300)]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, word string, n int")
    assert {r.word: r.n for r in word_counts(df, 7).collect()} == plain_counts(docs, 7)
    assert word_counts(df.limit(0), 7).collect() == []
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_documents(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert found(document_spelling(spark, sf0001)) == plain_variants(plain_counts(docs, 97))
