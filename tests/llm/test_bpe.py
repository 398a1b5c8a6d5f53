"""Encoding and decoding against the tokenizers library, and the stream's lookahead against whole words."""

from __future__ import annotations

import hashlib
import os
import random
import unicodedata

import numpy as np
import pytest

from detectframe.llm.bpe import Decoder, Vocabulary, document_tokens, encode_documents, lookahead, token_digests


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids(vocabulary, text):
    return np.frombuffer(vocabulary.encode(text), "<u4").tolist()


def odd_texts():
    """Made-up strings: every kind of character, long words, special tokens, broken contractions."""
    rng = random.Random(2)
    old = unicodedata.ucd_3_2_0.combining    # the order of younger combining marks depends on the Unicode version
    points = [c for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cn", "Cs") and unicodedata.combining(chr(c)) == old(chr(c))]
    yield from ["", " ", "It's THE end<|endoftext|>of <|startoftext|> it'LL'd", "<|endoftext", "ΟΔΥΣΣΕΥΣ Σ", "İstanbul ǅ ß ﬁ", "éå 각"]
    yield from ["".join(rng.choice("abcdeinorst") for _ in range(n)) for n in (50, 500, 5000, 30000)]
    yield from ["a" * 5000, "ha" * 3000, "!?" * 2000, "1234567890" * 30, "the" * 4000]
    for _ in range(300):
        kind = rng.choice([points[:0x250], points[:0x3000], points, [ord(c) for c in "aàA '!<|>\n\t sdtl0"]])
        yield "".join(chr(rng.choice(kind)) for _ in range(rng.randrange(80)))


def test_same_ids_as_the_library(path, library):
    vocabulary = Vocabulary(path)
    named = Decoder(vocabulary, named=True)
    for text in odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(vocabulary, text) == want, text[:80]
        assert named.feed(want) + named.end() == library.decode(want, skip_special_tokens=False)


def test_stream_equals_whole_words_for_random_merge_lists(path):
    """With small made-up merge lists, tokens given out early are those of the word merged at once."""
    rng = random.Random(4)
    for _ in range(200):
        v = Vocabulary.__new__(Vocabulary)
        v.letters = v.last_letters = list(range(256))
        v.length, merges, seen = {97 + i: 1 for i in range(3)}, [], {"a": 97, "b": 98, "c": 99}
        names = {i: x for x, i in seen.items()}
        for _ in range(rng.randrange(3, 25)):
            a, b = rng.choice(list(names)), rng.choice(list(names))
            if names[a] + names[b] not in seen and len(names[a] + names[b]) < 9:
                new = 1000 + len(merges)
                seen[names[a] + names[b]], names[new], v.length[new] = new, names[a] + names[b], v.length[a] + v.length[b]
                merges.append((a, b, new))
        v.merges = {(a, b): (r, m) for r, (a, b, m) in enumerate(merges)}
        v.lookahead = lookahead(merges, v.length)
        word = bytes(rng.choice(b"abc") for _ in range(2000))
        assert list(v.stream_word(word)) == v.merge(list(word))
        assert v.merge(list(word[:40])) == [*v.merge(list(word[:40]) + [7] * 20)][:-20]


def test_text_round_trip_in_portions(path):
    vocabulary = Vocabulary(path)
    text = "naïve café 各 \U0001f600 words"
    machine = Decoder(vocabulary)
    assert "".join(machine.feed([i]) for i in ids(vocabulary, text)) + machine.end() == text + " "


def test_documents(spark, sf0001, path, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for r in document_tokens(spark, sf0001).collect():
        want = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()


def test_odd_rows(spark, path):
    df = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "A b", 7), (None, "A b", 7)], "doc_id long, text string, ids int")
    got = sorted(encode_documents(df, path).collect(), key=lambda r: r.row.ids)
    assert [r.decoded for r in got] == ["", "", "a b ", "a b "] and got[0].ids == []
    assert token_digests(df, path).count() == 4 and token_digests(df.limit(0), path).count() == 0
