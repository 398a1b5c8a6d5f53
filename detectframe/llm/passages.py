"""Removal of passages that repeat across documents, located with Aho-Corasick automata.

A window is ``window`` consecutive words of one document.  Every word covered by a window that also
starts in a document with a smaller id is removed, so the first holder of a passage keeps it.

1. Each document names its sampled phrases: of the ``PHRASE`` -word phrases in a window, the one with
   the smallest hash.  Equal windows sample equal phrases, so a repeated window holds a phrase that
   several different texts sample, and Spark finds those by counting.
2. Each batch of documents compiles the confirmed phrases of its documents into an automaton and
   streams the documents through it.  Windows around the occurrences are compared by hash over the
   whole corpus, which gives the first document of each.
3. The words of windows that an earlier document holds are cut from the texts.

An automaton covers one batch, so its size follows the batch and not the corpus, and no document is
read against phrases that it can't hold.  Exact copies of a text take part once and are settled by
the id of the first copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.llm.rolling import LAST, Words, mask_spans, mix, sliding_min, slices, windows_hash
from detectframe.llm.storage import saved

PHRASE = 8
LETTERS = 3     # letters that stand for a word in an automaton, of 6 bits each


def sampled_phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each phrase, of the phrase that each window samples, and whether the window is whole."""
    phrases = windows_hash(words.hashes, PHRASE)
    return phrases, sliding_min(phrases, window - PHRASE + 1), words.whole(window)


def _phrases_of(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            _, sampled, whole = sampled_phrases(words, window)
            text = words.text_of(len(sampled))
            new = whole.copy()
            new[1:] &= (sampled[1:] != sampled[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
            rows = pa.array(text[new])
            yield pa.RecordBatch.from_arrays(
                [pa.array(sampled[new].view(np.int64)), batch.column("doc_id").take(rows), batch.column("text_key").take(rows)],
                names=["phrase", "doc_id", "text_key"])
    return run


def letters_of(hashes: np.ndarray) -> str:
    """Words as runs of ``LETTERS`` letters out of 64, which keeps the nodes of an automaton narrow."""
    shifts = np.arange(LETTERS, dtype=np.uint64) * np.uint64(6)
    return ((hashes[:, None] >> shifts & np.uint64(63)).astype(np.uint8) + 48).tobytes().decode("latin-1")


def occurrences(words: Words, phrases: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each place of a phrase, whether one of the wanted phrases (by hash) occurs there."""
    found = np.zeros(len(phrases), bool)
    held, at = np.unique(phrases, return_index=True)
    confirmed = np.isin(held, wanted)
    at = at[confirmed]
    if len(at):
        letters = letters_of(words.hashes)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in at.tolist():
            automaton.add_word(letters[i * LETTERS: (i + PHRASE) * LETTERS], i)
        automaton.make_automaton()
        hits = np.fromiter((x for hit in automaton.iter(letters) for x in hit), np.int64).reshape(-1, 2)
        hits = hits[hits[:, 0] % LETTERS == LETTERS - 1]        # those that start with a word
        places = hits[:, 0] // LETTERS - PHRASE + 1
        # Several wanted phrases can have the letters of a hit: any of them counts.
        found[places[np.isin(phrases[places], held[confirmed])]] = True
    return found


def _windows_of(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            phrases, sampled, whole = sampled_phrases(words, window)
            wanted = batch.column("phrases").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            found = occurrences(words, phrases, wanted)
            held = sliding_min(np.where(found, phrases, LAST), window - PHRASE + 1)
            places = np.flatnonzero(whole & (held == sampled))
            windows = windows_hash(words.hashes, window)[places]
            text = words.text_of(len(sampled))[places]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows.view(np.int64)), pa.array((mix(windows ^ sampled[places]) >> np.uint64(33)).astype(np.int32)),
                 batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                 pa.array((places - words.first[text]).astype(np.int32))],
                names=["window", "sampled", "doc_id", "text_key", "place"])
    return run


SPACES = re.compile(rb"([\x20\x09-\x0D]+)")


def without(text: bytes, gone: list[bool]) -> bytes:
    """The text without some of its words and the space after each; all other space stays, and the text ends as it did."""
    parts = SPACES.split(text)                  # words at even places, space between them
    first = 0 if parts[0] else 2                # space at the start comes after an empty part
    out = parts[:first]
    for k, g in enumerate(gone):
        if not g:
            out += parts[first + 2 * k: first + 2 * k + 2]
    if len(out) > first and gone[-1]:
        out[-1] = b"".join(parts[first + 2 * len(gone) - 1:])
    return b"".join(out)


def _cut(window: int, keep_space: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field("text")
            parts = pa.RecordBatch.from_arrays([texts, *batch.columns], names=["text", *batch.schema.names])
            for part in slices(iter([parts]), "text"):
                total, removed, kept = [], [], []
                for text, places, copied in zip(part.column("text"), part.column("places"), part.column("copied")):
                    words = (text.as_py() or "").encode().split()
                    gone = np.zeros(len(words), bool)
                    if copied.as_py():
                        gone[:] = len(words) >= window
                    elif places.is_valid:
                        gone = mask_spans(places.values.to_numpy(), window, len(words))
                    cut = int(gone.sum())
                    total.append(len(words))
                    removed.append(cut)
                    if keep_space:
                        kept.append(without((text.as_py() or "").encode(), gone.tolist()) if cut else (text.as_py() or "").encode())
                        continue
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if cut else words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["row", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 50, keep_space: bool = False) -> DataFrame:
    """Cut words of passages that an earlier document holds; one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through untouched.  Returns ``row`` (a
    struct of the columns given), ``n_words``, ``n_removed`` and ``kept_text`` (the kept words, joined
    by one space, or with the space that followed each if ``keep_space``).  A null text has no words.  Passages within one document don't count as repeats.
    Rows that share a doc_id are judged each by its own text and never count as earlier than each
    other.  A row without doc_id keeps all its words, and no other row loses words to it.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"window must be at least {2 * PHRASE} words")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    key = F.xxhash64("row.text")
    known = rows.where("row.doc_id IS NOT NULL AND row.text IS NOT NULL")
    texts = known.select(F.col("row.doc_id").cast("long").alias("doc_id"), key.alias("text_key"), F.col("row.text").alias("text"))

    holders = saved(texts.select("doc_id", "text_key", F.sha2("text", 256).alias("digest")), "text-keys")
    first = holders.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = holders.join(first, "digest").where("doc_id > first_id").select("doc_id", "text_key").distinct()

    sampled = saved(texts.mapInArrow(_phrases_of(window), "phrase long, doc_id long, text_key long"), "phrases")
    confirmed = (sampled.groupBy("phrase").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high"))
                 .where("low < high").select("phrase"))
    wanted = (sampled.join(confirmed, "phrase").join(copies, ["doc_id", "text_key"], "left_anti")
              .groupBy("doc_id", "text_key").agg(F.collect_set("phrase").alias("phrases")))
    windows = saved(
        texts.join(wanted, ["doc_id", "text_key"])
        .mapInArrow(_windows_of(window), "window long, sampled int, doc_id long, text_key long, place int"), "windows")
    earliest = (windows.groupBy("window", "sampled").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                .where("first_id < last_id").drop("last_id"))
    repeats = (windows.join(earliest, ["window", "sampled"]).where("doc_id > first_id")
               .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"), F.lit(False).alias("copied")))
    gone = repeats.unionByName(copies.select("*", F.lit(None).cast("array<int>").alias("places"), F.lit(True).alias("copied")))

    # Stored first, so that the shuffled windows are off the disks before whole texts are shuffled.
    gone = saved(gone, "gone").withColumnsRenamed({"doc_id": "gone_id", "text_key": "gone_key"})
    out = rows.join(gone, (F.col("row.doc_id") == F.col("gone_id")) & (key == F.col("gone_key")), "left").select("row", "places", "copied")
    schema = out.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return out.mapInArrow(_cut(window, keep_space), schema)


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Words of each document, how many an earlier document already holds in a run of 50, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
