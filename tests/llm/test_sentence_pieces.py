"""Piece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from detectframe.llm.sentence_pieces import PieceVocabulary, document_pieces, encode_documents, library_differences, piece_digests


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    """Made-up strings: runs of spaces, rare letters, strings of special pieces, long words."""
    rng = random.Random(3)
    letters = ["  ", "▁", "é", "漢", "字", "😀", "\n", "\t", "\x00", "ﬁ", "<s>", "<0x41>", "́", "ข", "ab", "the", "----", "1", "�", " "]
    return ["", " ", "  ", "x", "a" * 5_000, "word " * 300_000, "ab" * 40 + "漢" * 99] + [
        "".join(rng.choice(letters) for _ in range(rng.choice([1, 3, 10, 80]))) for _ in range(2_000)]


def test_equals_library(path):
    vocabulary = PieceVocabulary(path)
    for text in odd_texts():
        own = [*vocabulary.encode(text)]
        ids = [i for part in own for i in part.tolist()]
        assert ids == vocabulary.library.encode(text), text[:200]
        assert "".join(vocabulary.decode(iter(own))) == vocabulary.library.decode(ids)


def test_broken_bytes_decode_as_in_the_library(path):
    vocabulary = PieceVocabulary(path)
    rng = random.Random(4)
    for _ in range(3_000):
        ids = [rng.choice([0, 259, 300, 28705, *rng.choices(vocabulary.byte_ids, k=9)]) for _ in range(6)]
        assert "".join(vocabulary.decode([np.array(ids)])) == vocabulary.library.decode(ids), ids


def test_rows(spark, path):
    rows = [(1, None, "a"), (2, "", "b"), (2, "Twice told", "c"), (2, "Twice told", "c"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = PieceVocabulary(path).library
    got = encode_documents(docs, path).collect()
    assert sorted(map(str, (tuple(r.row) for r in got))) == sorted(map(str, rows))
    for r in got:
        assert r.ids == library.encode(r.row.text or "") and r.decoded == (r.row.text or "")
    assert encode_documents(docs.limit(0), path).collect() == []
    for r in piece_digests(docs.where("doc_id = 2 and text <> ''"), path).collect():
        ids = library.encode("Twice told")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(b"Twice told").hexdigest()


def test_documents(spark, path, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert library_differences(docs, path).count() == 0
    assert document_pieces(spark, sf0001, path).count() == docs.count()
