"""Encoding and decoding with SentencePiece vocabularies of the merge type (BPE with byte fallback).

A stretch of text starts as single characters.  An agenda holds every pair of neighbours whose joined
text is a piece; the pair with the highest score is joined first, the leftmost of equals, and its new
neighbours enter the agenda.  What no piece covers is written as bytes.

No piece can reach over two neighbouring characters that no piece holds side by side, so texts are cut
there first.  Short stretches repeat a lot and are worked out once by each process.

``library_differences`` holds the result against the ``sentencepiece`` library, batch by batch.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from detectframe.llm.columns import as_rows
from detectframe.llm.rolling import slices

SPACE = "▁"
UNKNOWN = " ⁇ "
CACHED_STRETCHES = 1_000_000
PORTION = 1 << 20
SCANNED = 48            # characters up to which going through the agenda is quicker than keeping it as a heap
NO_PIECE = 1 << 40

# A byte that starts no whole character becomes one replacement character, and reading goes on after it.
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceVocabulary:
    """A ``.model`` file of the ``sentencepiece`` library: merge type, byte fallback, no unused or user-defined pieces."""

    def __init__(self, path: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte_ids)) or any(map(library.is_unused, ids)):
            raise ValueError(f"{path}: needs a piece for each byte, and no unused pieces")
        pieces = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.id_of = {pieces[i]: i for i in plain}
        best_first = {score: k for k, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        halves = {self.id_of[p[:k]] * len(pieces) + self.id_of[p[k:]]: i for p, i in self.id_of.items() for k in range(1, len(p))
                  if p[:k] in self.id_of and p[k:] in self.id_of}
        self.joined = halves                # two pieces, as one number, and the piece that they make
        self.rank = {two: best_first[library.get_score(i)] for two, i in halves.items()}
        self.pairs = {p[k: k + 2] for p in self.id_of for k in range(len(p) - 1)}
        self.surface = [b""] * len(pieces)
        for i in ids:
            if library.is_unknown(i):
                self.surface[i] = UNKNOWN.encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        for i in plain:
            self.surface[i] = pieces[i].replace(SPACE, " ").encode()
        self.opens_with_space = {i for i in plain if pieces[i].startswith(SPACE)}
        # Where a space only opens pieces, stretches begin at spaces; characters that no longer piece holds stand alone.
        if all(SPACE not in p.lstrip(SPACE) for p in self.id_of):
            lone = re.escape("".join(map(chr, range(128))).translate({ord(c): None for pair in self.pairs for c in pair}))
            self.stretches = re.compile(f"{SPACE}*[^{SPACE}{lone}]+|{SPACE}+" + f"|[{lone}]" * bool(lone)).findall
            self.next_cut = re.compile(f"(?<!{SPACE}){SPACE}").search
        else:
            self.stretches, self.next_cut = re.compile("(?s).+").findall, re.compile(r"\Z").search
        self.known: dict[str, bytes] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Join the pieces of a stretch by the agenda."""
        rank, joined, size = self.rank, self.joined, len(self.surface)
        agenda = [rank.get(a * size + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        if len(parts) < SCANNED:
            while agenda and (best := min(agenda)) < NO_PIECE:
                i = agenda.index(best)
                parts[i] = joined[parts[i] * size + parts.pop(i + 1)]
                del agenda[i]
                if i:
                    agenda[i - 1] = rank.get(parts[i - 1] * size + parts[i], NO_PIECE)
                if i < len(agenda):
                    agenda[i] = rank.get(parts[i] * size + parts[i + 1], NO_PIECE)
            return parts
        agenda = [(best, i, parts[i], parts[i + 1]) for i, best in enumerate(agenda) if best < NO_PIECE]
        heapq.heapify(agenda)
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue                    # one of the two has been joined with another since
            parts[i], parts[j], after[i] = joined[left * size + right], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (best := rank.get(parts[a] * size + parts[b], NO_PIECE)) < NO_PIECE:
                    heapq.heappush(agenda, (best, a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def stretch(self, text: str) -> bytes:
        """Ids of a stretch as 32-bit integers; a long one is cut where no piece holds both neighbours."""
        try:
            parts = [self.id_of[c] for c in text]
        except KeyError:                    # characters that only bytes can write
            return self.remember(text, b"".join(
                self.stretch(part) if part[0] in self.id_of else array("i", [self.byte_ids[b] for b in part.encode()]).tobytes()
                for part in ("".join(same) for _, same in groupby(text, self.id_of.__contains__))))
        if len(text) > SCANNED:
            cuts = [k for k, pair in enumerate(map(str.__add__, text, text[1:]), 1) if pair not in self.pairs]
            return b"".join([array("i", self.merge(parts[a:b])).tobytes() for a, b in zip([0, *cuts], [*cuts, len(text)])])
        return self.remember(text, array("i", self.merge(parts)).tobytes())

    def remember(self, text: str, held: bytes) -> bytes:
        if len(text) <= SCANNED:
            if len(self.known) >= CACHED_STRETCHES:
                self.known.clear()
            self.known[text] = held
        return held

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Ids of a text, in portions; none for an empty text."""
        plain = self.library.normalize(text)
        at = 0
        while at < len(plain):
            cut = self.next_cut(plain, at + PORTION) if len(plain) - at > PORTION else None
            end = cut.start() if cut else len(plain)
            known = self.known
            yield np.frombuffer(b"".join([known.get(s) or self.stretch(s) for s in self.stretches(plain, at, end)]), np.int32)
            at = end

    def decode(self, portions: Iterator[np.ndarray]) -> Iterator[str]:
        """The text of ids, in portions; the space put before every text is taken off again.

        A character's bytes may go on after a control id, which an encoded text never holds.
        """
        characters = codecs.getincrementaldecoder("utf-8")("each_byte")
        begun = False
        for ids in portions:
            held = ids.tolist()
            data = b"".join(map(self.surface.__getitem__, held))
            if not begun and data:
                begun = True
                data = data[next(i for i in held if self.surface[i]) in self.opens_with_space:]
            yield characters.decode(data)
        yield characters.decode(b"", True)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> PieceVocabulary:
    """The vocabulary of a file, read once by each process."""
    return PieceVocabulary(path)


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        for batch in slices((pa.RecordBatch.from_arrays([b.column(0), b.column(0).field("text")], names=["row", "text"]) for b in batches), "text"):
            held = [[*pieces.encode(t or "")] for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(sum(map(len, ids)) for ids in held)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *(x for ids in held for x in ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                 pa.array(["".join(pieces.decode(iter(ids))) for ids in held], pa.string())], names=["row", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of every row's ``text``, and the text that they decode to.

    Returns ``row`` (a struct of the columns given, so that none can clash), ``ids`` and ``decoded``.  A
    null or empty text has no ids.  Every row counts, repeated ones too; an empty table gives no rows.
    The file must lie at the same path on every worker.
    """
    rows = as_rows(docs)
    schema = StructType([*rows.schema, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return rows.mapInArrow(_encode(model_path), schema)


def _differences(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            theirs = pieces.library.encode(texts, num_threads=1)
            found = []
            for i, (text, ids) in enumerate(zip(texts, theirs)):
                own = [*pieces.encode(text)]
                if [x for part in own for x in part.tolist()] != ids or "".join(pieces.decode(iter(own))) != pieces.library.decode(ids):
                    found.append(i)
            yield batch.take(pa.array(found, pa.int64()))
    return run


def library_differences(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, text) of the rows that the ``sentencepiece`` library encodes or decodes otherwise: none, if all is well."""
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(_differences(model_path), rows.schema)


def _digest(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        names = [str(i) for i in range(len(pieces.surface))]
        for batch in slices(batches, "text"):
            out = []
            for text in batch.column("text"):
                count, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()

                def counted() -> Iterator[np.ndarray]:
                    nonlocal count
                    for ids in pieces.encode(text.as_py() or ""):
                        of_ids.update((("," if count else "") + ",".join(map(names.__getitem__, ids.tolist()))).encode())
                        count += len(ids)
                        yield ids

                for part in pieces.decode(counted()):
                    of_text.update(part.encode())
                out.append((count, of_ids.hexdigest(), of_text.hexdigest()))
            counts, ids, texts = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids of each text, and digests of its ids and of the text they decode to: compares encoders without moving ids."""
    return docs.select("doc_id", "text").mapInArrow(_digest(model_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece count and digests of every document's encoding and decoding."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
