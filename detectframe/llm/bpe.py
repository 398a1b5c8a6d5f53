"""Byte-pair encoding and decoding as streams, for vocabularies whose last letter carries a word end.

Encoding reads a word letter by letter into a window, merges the window, and emits the tokens that no
later letter can change.  How far a later letter can reach is worked out from the merge list once
(``lookahead``), so memory stays constant however long a word is.  Decoding turns ids into bytes and
bytes into text as they come, holding back only the bytes of an unfinished character.

Ids equal those of the ``tokenizers`` library, but for characters that only one side's Unicode tables
know yet, and for the order of several recent combining marks on one letter.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from detectframe.llm.columns import as_rows
from detectframe.llm.rolling import slices

WORD_END = "</w>"
CACHED_WORDS = 1_000_000
NO_MERGE = (1 << 40, -1)


def letter_names() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def lookahead(merges: list[tuple[int, int, int]], length: dict[int, int]) -> int:
    """Letters after a token's end that can decide whether it stays as it is.

    ``merges`` are (left, right, merged) in rank order.  A merge depends on what follows it only if its
    right part, or a piece at the end of that part, would merge to the right earlier, that is by a merge
    of lower rank; which in turn depends on what follows that.  So one pass in rank order is enough.
    """
    ends: dict[int, set[int]] = {}          # a token, and the pieces that can stand at its end
    reach: dict[int, int] = {}              # farthest letter that decides the known merges of a left part
    for left, right, merged in merges:
        pieces = ends.setdefault(right, {right})
        needs = length[right] + max((reach.get(p, 0) for p in pieces), default=0)
        reach[left] = max(reach.get(left, 0), needs)
        ends.setdefault(merged, {merged}).update(pieces)
    return max(reach.values(), default=0)


class Vocabulary:
    """A vocabulary file of the ``tokenizers`` format: BPE with word ends, lower case, white space dropped."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        self.pieces = {i: x for x, i in [*ids.items(), *self.special.items()]}
        names = letter_names()
        self.letters = [ids[names[b]] for b in range(256)]
        self.last_letters = [ids[names[b] + WORD_END] for b in range(256)]
        self.bytes_of_name = {c: b for b, c in names.items()}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in stored["model"]["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.merges = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(merges)}
        self.length = {i: len(x.removesuffix(WORD_END)) for x, i in ids.items()}
        self.lookahead = lookahead(merges, self.length)
        split = next(x for x in stored["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")["pattern"]["Regex"]
        self.find_words = regex.compile(split).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, tokens: list[int]) -> list[int]:
        """Join neighbours by the merge list, lowest rank first and from the left."""
        find = self.merges.get
        if len(tokens) < 64:
            found = [find(pair, NO_MERGE) for pair in zip(tokens, tokens[1:])]
            while found and (best := min(found)) is not NO_MERGE:
                i = found.index(best)
                tokens[i: i + 2] = [best[1]]
                del found[i]
                if i:
                    found[i - 1] = find((tokens[i - 1], tokens[i]), NO_MERGE)
                if i < len(found):
                    found[i] = find((tokens[i], tokens[i + 1]), NO_MERGE)
            return tokens
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        queue = [(m[0], i, tokens[i], tokens[i + 1], m[1]) for i in range(len(tokens) - 1) if (m := find((tokens[i], tokens[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != left or j < 0 or tokens[j] != right:
                continue
            tokens[i], tokens[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (m := find((tokens[a], tokens[b]))):
                    heapq.heappush(queue, (m[0], a, tokens[a], tokens[b], m[1]))
        return [t for t in tokens if t >= 0]

    def stream_word(self, letters: bytes) -> Iterator[int]:
        """Tokens of one word, each given out as soon as the letters still to come can't change it."""
        step = 2 * self.lookahead + 64
        window: list[int] = []
        for at in range(0, len(letters), step):
            ended = at + step >= len(letters)
            window += [self.letters[b] for b in letters[at: at + step]]
            if ended:
                window[-1] = self.last_letters[letters[-1]]
            tokens = self.merge(window.copy())
            if ended:
                yield from tokens
                return
            stable = end = 0
            for token in tokens:
                end += self.length[token]
                if end + self.lookahead > len(window):
                    break
                stable = end
                yield token
            window = window[stable:]

    def word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        found = self.known.get(word)
        if found is None:
            found = np.fromiter(self.stream_word(word.encode()), "<u4").tobytes()
            if len(word) <= 64:
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                self.known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; strings of special tokens become those tokens."""
        parts = self.find_special(text) if self.find_special and any(s in text for s in self.special) else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                # Lower case letter by letter: a sigma at a word's end is no exception.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                known = self.known
                out += [known.get(w) or self.word(w) for w in self.find_words(plain)]
        return b"".join(out)

    def piece_bytes(self, token: int) -> bytes:
        """What a token adds to a text; a word end is a space, a special token its own string."""
        piece = self.pieces[token]
        if piece in self.special:
            return piece.encode()
        ended = piece.endswith(WORD_END) and len(piece) > len(WORD_END)
        return bytes(self.bytes_of_name[c] for c in (piece.removesuffix(WORD_END) if ended else piece)) + b" " * ended


class Decoder:
    """Ids in, text out, in any portions; holds only the bytes of a character that isn't complete.

    ``named``: give the tokens' names with a space between, as decoding does where a vocabulary file
    names no decoder.  Otherwise: the text itself, with a space after each word.
    """

    def __init__(self, vocabulary: Vocabulary, named: bool = False):
        self.named = named
        self.bytes_of = {i: p.encode() if named else vocabulary.piece_bytes(i) for i, p in vocabulary.pieces.items()}
        self.restart()

    def restart(self) -> None:
        self.begun = False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        parts = list(map(self.bytes_of.__getitem__, ids))
        if not self.named:
            return self.characters.decode(b"".join(parts))
        out = self.characters.decode(b" " * (self.begun and bool(parts)) + b" ".join(parts))
        self.begun |= bool(parts)
        return out

    def end(self) -> str:
        out = self.characters.decode(b"", True)
        self.restart()
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once by each process."""
    return Vocabulary(path)


@lru_cache(maxsize=4)
def decoder(path: str, named: bool) -> Decoder:
    return Decoder(vocabulary(path), named)


PORTION = 1 << 16


def _decoded(machine: Decoder, ids: np.ndarray) -> Iterator[str]:
    for at in range(0, len(ids), PORTION):
        yield machine.feed(ids[at: at + PORTION].tolist())
    yield machine.end()


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, machine = vocabulary(path), decoder(path, False)
        for batch in slices((pa.RecordBatch.from_arrays([b.column(0), b.column(0).field("text")], names=["row", "text"]) for b in batches), "text"):
            held = [np.frombuffer(words.encode(t or ""), "<u4").astype(np.int32) for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, held)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(held))),
                 pa.array(["".join(_decoded(machine, ids)) for ids in held], pa.string())], names=["row", "ids", "decoded"])
    return run


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids of every row's ``text``, and the text that they decode to.

    Returns ``row`` (a struct of the columns given), ``ids`` and ``decoded`` (lower case, a space after
    each word).  A null or empty text has no tokens.  The file must lie at the same path on every worker.
    """
    rows = as_rows(docs)
    schema = StructType([*rows.schema, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return rows.mapInArrow(_encode(vocabulary_path), schema)


def _digest(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, machine = vocabulary(path), decoder(path, True)
        for batch in slices(batches, "text"):
            out = []
            for text in batch.column("text"):
                ids = words.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in _decoded(machine, np.frombuffer(ids, "<u4")):
                    decoded.update(part.encode())
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            counts, of_ids, of_text = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number of tokens of each text, and digests of its ids and of their names: compares encoders without moving tokens."""
    return docs.select("doc_id", "text").mapInArrow(_digest(vocabulary_path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's encoding and decoding."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
