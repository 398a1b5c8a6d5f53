"""Token alignment against sets of byte offsets and plain counts of linked ids."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from detectframe.llm.alignment import align_documents, alignment_digests, document_alignment, group_starts
from detectframe.llm.bpe import letter_names
from detectframe.llm.storage import saved

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def paths():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(paths):
    """Groups of a text as lists of ids, straight from the two libraries."""
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in letter_names().items()}

    def groups(text):
        if not text:
            return []
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            return []
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        cuts = sorted({*ends_a} & {*ends_b})
        out, i, j = [], 0, 0
        for cut in cuts:
            k, m = ends_a.index(cut, i) + 1, ends_b.index(cut, j) + 1
            out.append((ids_a[i:k], ids_b[j:m]))
            i, j = k, m
        return out
    return groups


def expected(docs, plain):
    held = [plain(text) for _, text in docs]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in held]
    count = Counter(pair for of_doc in links for pair in of_doc)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    out = []
    for (doc_id, _), groups, of_doc in zip(docs, held, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(of_doc.values()),
                    sum(t for p, t in of_doc.items() if count[p] == best[p[0]]), sum(t * count[p] for p, t in of_doc.items()),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return Counter(out)


def test_group_starts():
    rng = random.Random(5)
    for _ in range(3_000):
        a = np.cumsum([rng.choice([1, 1, 1, 2, 5]) for _ in range(rng.choice([1, 3, 10, 60]))])
        extra = [rng.randint(1, int(a[-1])) for _ in range(rng.choice([0, 1, 5]))]
        b = np.unique([*(x for x in a.tolist() if rng.random() < 0.9), *extra, int(a[-1])])
        common = np.intersect1d(a, b)[:-1]
        for got, ends in zip(group_starts(a, b), (a, b)):
            assert got.tolist() == [0, *(np.searchsorted(ends, common) + 1).tolist()]


def test_rows(spark, paths, plain):
    # Made-up texts: one that a side can't spell, special strings, runs without common ends, repeated rows.
    texts = [None, "", " ", "a▁b", "<s> <|endoftext|> </s>", "=" * 301 + "-" * 77, "漢字かな交じり文 😀😀", "1234567 x\r\n\t  y", "the cat", "the cat", "It's the café's", "word and " * 150_000]
    docs = [(i % 10, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, pairs string")
    got = Counter(map(tuple, alignment_digests(df, *paths).collect()))
    assert got == expected(docs, plain)
    for r in align_documents(df.where("length(text) < 1000"), *paths).collect():
        groups = plain(r.row.text)
        assert [r.a_ids, r.b_ids] == [[x for g in groups for x in g[k]] for k in (0, 1)]
        assert [*zip(r.a_in_group, r.b_in_group)] == [(len(a), len(b)) for a, b in groups]
    assert alignment_digests(df.limit(0), *paths).collect() == []
    assert alignment_digests(df.where("text = ''"), *paths).collect()[0].n_a == 0


def test_documents(spark, sf0001, plain):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, document_alignment(spark, sf0001).collect())) == expected(docs, plain)


def test_tables_of_wide_rows_are_read_in_small_parts(spark):
    stored = saved(spark.range(50).coalesce(1), "wide_rows", 8)
    per_file = stored.groupBy(F.input_file_name()).count()
    assert stored.count() == 50 and per_file.agg(F.max("count")).first()[0] == 8
