"""Alignment of two tokenizers over the same texts: a byte-level vocabulary (A) and a piece vocabulary (B).

Places where a token of A and a token of B end at the same byte cut the tokens into groups.  Most groups
hold one token of each side, in long stretches where the two indices keep the same distance.  Such a
stretch is skipped by comparing the end arrays at that distance, in steps of doubling length;
where they part, the group is settled token by token and the distance is set anew.

Tokens of one group are linked.  How many documents hold a linked pair of ids is counted over the whole
corpus.  Documents are counted in blocks first, so an id pair costs one row a block however common it is,
and the counts return to the blocks in the same way.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from detectframe.llm.bpe import letter_names
from detectframe.llm.columns import as_rows
from detectframe.llm.rolling import slices
from detectframe.llm.sentence_pieces import PieceVocabulary
from detectframe.llm.storage import saved

# How byte-level vocabularies of this kind split a text into words before joining bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_STEP = 8
BLOCK_LINKS = 1 << 19       # linked id pairs after which a block of documents is closed
FILE_BLOCKS = 8             # blocks in a stored file; each holds several MB


class BytePieces:
    """A byte-level vocabulary in the format of the ``tokenizers`` library, its merges in the order of their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {x["content"] for x in stored["added_tokens"]}
        bytes_of_name = {c: b for b, c in letter_names().items()}
        ids = stored["model"]["vocab"]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in stored["model"]["merges"]]
        merged = [ids[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError(f"{path}: its merges aren't in the order of their ids")
        ranks = {bytes(map(bytes_of_name.__getitem__, piece)): i for piece, i in ids.items() if piece not in special}
        self.encode = tiktoken.Encoding("byte pieces", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.surface = [b""] * (max(ids.values()) + 1)
        for piece, i in ranks.items():
            self.surface[i] = piece


class Groups:
    """Tokens of both sides, and where each group of them begins."""

    def __init__(self, a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray):
        self.a, self.b, self.first_a, self.first_b = a, b, first_a, first_b
        self.sizes_a, self.sizes_b = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))


def group_starts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each group's first token on either side; the last ends are equal."""
    begins_a, begins_b = np.ones(len(ends_a), bool), np.ones(len(ends_b), bool)
    bytes_a, bytes_b = ends_a.astype("<u4").tobytes(), ends_b.astype("<u4").tobytes()
    list_a, list_b = ends_a.tolist(), ends_b.tolist()
    n, i, j = len(list_a), 0, 0
    inner_a: list[int] = []
    inner_b: list[int] = []
    while i < n:
        step = FIRST_STEP                   # equal ends at this distance: longer and longer steps
        while (a := bytes_a[4 * i: 4 * (i + step)]) == (b := bytes_b[4 * j: 4 * (j + step)]) and a:
            i, j, step = i + step, j + step, 2 * step
        if i >= n:
            break
        apart = int.from_bytes(a, "little") ^ int.from_bytes(b, "little")
        equal = ((apart & -apart).bit_length() - 1) // 32       # before the first ends that differ
        i, j = i + equal, j + equal
        end_a, end_b = list_a[i], list_b[j]
        while end_a != end_b:               # an irregular group, up to the next common end
            if end_a < end_b:
                i += 1
                inner_a.append(i)
                end_a = list_a[i]
            else:
                j += 1
                inner_b.append(j)
                end_b = list_b[j]
        i, j = i + 1, j + 1
    begins_a[inner_a] = False
    begins_b[inner_b] = False
    return np.flatnonzero(begins_a), np.flatnonzero(begins_b)


NO_TOKENS = Groups(*[np.zeros(0, np.int64)] * 4)


class Aligner:
    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = BytePieces(byte_path), PieceVocabulary(piece_path)
        self.lengths_a, self.lengths_b = (np.array([*map(len, v.surface)]) for v in (self.a, self.b))
        # What a token adds to a written group: its id, and what follows inside or at the end of its side.
        self.names = np.array([f"{i}{mark}" for v, marks in ((self.a, ",|"), (self.b, ",;")) for i in range(len(v.surface)) for mark in marks], "S")
        self.pairs_from = len(self.b.surface)

    def align(self, text: str | None) -> Groups:
        """Groups of a text with a space before it; none if it is null or empty, or if pieces spell another text."""
        if not text:
            return NO_TOKENS
        b = np.concatenate([*self.b.encode(text)]).astype(np.int64)
        if b"".join(map(self.b.surface.__getitem__, b.tolist())) != f" {text}".encode():
            return NO_TOKENS
        a = np.array(self.a.encode(f" {text}"), np.int64)       # bytes can spell every text
        return Groups(a, b, *group_starts(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])))

    def links(self, groups: Groups) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked id pairs as one number each, in order, and how often each is linked."""
        sizes = groups.sizes_a * groups.sizes_b
        one = sizes == 1
        pairs = [groups.a[groups.first_a[one]] * self.pairs_from + groups.b[groups.first_b[one]]]
        times = [np.ones(len(pairs[0]), np.int64)]
        small = np.flatnonzero(~one & (sizes <= 64))
        if len(small):
            group = np.repeat(small, sizes[small])
            at = np.arange(len(group)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
            side_b = groups.sizes_b[group]
            pairs.append(groups.a[groups.first_a[group] + at // side_b] * self.pairs_from + groups.b[groups.first_b[group] + at % side_b])
            times.append(np.ones(len(group), np.int64))
        for g in np.flatnonzero(sizes > 64):
            # Long groups repeat few ids: count them before pairing.
            a, of_a = np.unique(groups.a[groups.first_a[g]:][: groups.sizes_a[g]], return_counts=True)
            b, of_b = np.unique(groups.b[groups.first_b[g]:][: groups.sizes_b[g]], return_counts=True)
            pairs.append((a[:, None] * self.pairs_from + b).ravel())
            times.append((of_a[:, None] * of_b).ravel())
        if len(pairs) == 1:
            return np.unique(pairs[0], return_counts=True)
        pairs, times = np.concatenate(pairs), np.concatenate(times)
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        return pairs[first], np.add.reduceat(times[order], first) if len(first) else times

    def written(self, groups: Groups) -> bytes:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, side by side."""
        if not len(groups.a):
            return b""
        out = np.empty(len(groups.a) + len(groups.b), np.int64)
        last_a, last_b = np.zeros(len(groups.a), np.int64), np.zeros(len(groups.b), np.int64)
        last_a[groups.first_a + groups.sizes_a - 1] = 1
        last_b[groups.first_b + groups.sizes_b - 1] = 1
        out[np.arange(len(groups.a)) + np.repeat(groups.first_b, groups.sizes_a)] = 2 * groups.a + last_a
        out[np.arange(len(groups.b)) + np.repeat(groups.first_a + groups.sizes_a, groups.sizes_b)] = 2 * (len(self.a.surface) + groups.b) + last_b
        return self.names[out].tobytes().translate(None, b"\0")[:-1]


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """Both vocabularies, read once by each process."""
    return Aligner(byte_path, piece_path)


def lists(parts: list[np.ndarray], kind: type = np.int32) -> pa.Array:
    """One list for each array."""
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, kind), *parts]).astype(kind)))


def _align(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in slices((pa.RecordBatch.from_arrays([b.column(0), b.column(0).field("text")], names=["row", "text"]) for b in batches), "text"):
            found = [both.align(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(lists([getattr(g, x) for g in found]) for x in ("a", "b", "sizes_a", "sizes_b"))],
                                             names=["row", "a_ids", "b_ids", "a_in_group", "b_in_group"])
    return run


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Tokens of every row's ``text`` by both vocabularies, and how many of each side make up each group.

    Returns ``row`` (a struct of the columns given, so that none can clash), ``a_ids``, ``b_ids``,
    ``a_in_group`` and ``b_in_group``.  All four are empty for null and empty texts, and for texts that
    pieces can't spell (the sign that stands for a space in piece vocabularies).  Repeated rows are aligned
    each by itself; an empty table gives no rows.  Both files must lie at the same path on every worker.
    """
    rows = as_rows(docs)
    found = [StructField(x, ArrayType(IntegerType())) for x in ("a_ids", "b_ids", "a_in_group", "b_in_group")]
    return rows.mapInArrow(_align(byte_path, piece_path), StructType([*rows.schema, *found]))


DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK = f"docs array<struct<doc_id {{}}, {DOCUMENT}>>, n_pairs array<int>, place array<int>, times array<long>, pairs array<long>, held array<int>"


def _blocks(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        docs: list[tuple] = []
        ids: list[pa.Array] = []
        pairs: list[np.ndarray] = []
        times: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            distinct, place, held = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            of_docs = pa.StructArray.from_arrays([pa.concat_arrays(ids), *(pa.array(x) for x in zip(*docs))],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            out = pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), of_docs), lists([np.array([*map(len, pairs)])]),
                 lists([place]), lists([np.concatenate(times)], np.int64), lists([distinct], np.int64), lists([held])],
                names=["docs", "n_pairs", "place", "times", "pairs", "held"])
            for x in (docs, ids, pairs, times):
                x.clear()
            return out

        links = 0
        for batch in slices(batches, "text"):
            for i, text in enumerate(batch.column("text")):
                groups = both.align(text.as_py())
                linked, often = both.links(groups)
                written = both.written(groups)
                docs.append((len(groups.a), len(groups.b), len(groups.first_a), int((groups.sizes_a * groups.sizes_b).sum()),
                             hashlib.sha256(written).hexdigest() if written else ""))
                ids.append(batch.column("doc_id").slice(i, 1))
                pairs.append(linked)
                times.append(often)
                links += len(linked)
                if links >= BLOCK_LINKS:
                    yield block()
                    links = 0
        if docs:
            yield block()
    return run


def _counted(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of one block with the counts of their links, looked up among the answers for the block's pairs."""
    docs, n_pairs, place, times = (blocks.column(c).combine_chunks().flatten() for c in ("docs", "n_pairs", "place", "times"))
    place, times = place.to_numpy(), times.to_numpy()
    ends = np.cumsum(n_pairs.to_numpy())
    order = np.argsort(answers.column("pairs").to_numpy())      # places count the block's pairs in order
    out = []
    for name in ("best", "n"):
        of_pair = answers.column(name).to_numpy().astype(np.int64)[order]
        total = np.concatenate([[0], np.cumsum(of_pair[place] * times)])
        out.append(pa.array(np.diff(total[ends], prepend=0)))
    return pa.Table.from_arrays([*docs.flatten(), *out], names=[*(f.name for f in docs.type), "n_best", "count_sum"])


def alignment_digests(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """For each row its numbers of tokens, groups and links, a digest of its groups, and how common its links are.

    A pair's count is the number of rows of the whole table that hold it linked.  ``n_best`` counts the links whose
    count is the highest that any pair with the same A id has, ``count_sum`` adds the counts up.  Texts
    without tokens (see ``align_documents``) have zeros and an empty digest.
    """
    texts = docs.select("doc_id", "text")
    schema = BLOCK.format(texts.schema["doc_id"].dataType.simpleString())
    blocks = saved(texts.mapInArrow(_blocks(byte_path, piece_path), schema).withColumn("block", F.monotonically_increasing_id()), "linked_ids", FILE_BLOCKS)
    linked = blocks.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("block", "x.pairs", "x.held")
    counts = saved(linked.groupBy("pairs").agg(F.sum("held").alias("n")), "link_counts")
    # One row for each id of the vocabulary at most.
    a_id = F.floor(F.col("pairs") / F.lit(aligner(byte_path, piece_path).pairs_from)).alias("a_id")
    highest = counts.groupBy(a_id).agg(F.max("n").alias("highest"))
    judged = counts.join(F.broadcast(highest), a_id == F.col("a_id")).select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = linked.select("block", "pairs").join(judged, "pairs").select(F.col("block").alias("of_block"), "pairs", "n", "best")
    # One block and its answers at a time meet in a task, however many blocks it gets.
    rows = blocks.select("block", "docs", "n_pairs", "place", "times").groupBy("block").cogroup(answers.groupBy("of_block"))
    return rows.applyInArrow(_counted, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {DOCUMENT}, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary line up over every document."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return alignment_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
