"""Removal of every long byte string that stands in more than one place.

1. Each window of a text names a sampled phrase, the short byte string of smallest hash in it.  Equal
   windows name equal phrases, so a repeated window's phrase stands in two places.
2. Stretches of text around phrases that do are gathered by phrase.  Equal stretches are repeats as they
   are.  The others are laid over each other at the phrase and compared column by column.
3. The bytes of repeated windows are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.llm.aligned import repeated_starts
from detectframe.llm.columns import as_rows
from detectframe.llm.rolling import BYTE_VALUES, mix, slices, sliding_min, spans_hash, text_bytes, windows_hash
from detectframe.llm.storage import saved

PHRASE = 32
COLLECTION = 1 << 23


class Windows:
    """For each window of a batch of texts, where its sampled phrase stands and whether one text holds it all."""

    def __init__(self, column: pa.Array, window: int):
        self.data, self.offsets = text_bytes(column)
        self.values = BYTE_VALUES[self.data]
        self.text = np.repeat(np.arange(len(column)), np.diff(self.offsets))
        self.phrases = windows_hash(self.values, PHRASE)
        # The place in the low bits: the first of equal phrases is taken.
        bits = max(20, len(self.data).bit_length())
        ranked = self.phrases >> np.uint64(bits) << np.uint64(bits) | np.arange(len(self.phrases), dtype=np.uint64)
        self.at = (sliding_min(ranked, window - PHRASE + 1) & np.uint64((1 << bits) - 1)).astype(np.int64)
        self.whole = self.text[: len(self.at)] == self.text[window - 1: window - 1 + len(self.at)]

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First window, and the one after the last, of each run of windows that sample one place."""
        windows = np.flatnonzero(self.whole)
        if not len(windows):
            return windows, windows
        new = np.flatnonzero(np.concatenate([[True], (np.diff(windows) > 1) | (np.diff(self.at[windows]) != 0)]))
        return windows[new], windows[np.append(new[1:], len(windows)) - 1] + 1


def _phrases_of(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = Windows(batch.column("text"), window)
            at = held.at[held.runs()[0]]
            order = np.lexsort((held.phrases[at], held.text[at]))
            text, phrase = held.text[at][order], held.phrases[at][order]
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (phrase[1:] != phrase[:-1])])) if len(at) else at
            rows = pa.array(text[new])
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase[new].view(np.int64)), pa.array(np.diff(np.append(new, len(text))).astype(np.int64)),
                 batch.column("text_id").take(rows), batch.column("text_key").take(rows)], names=["phrase", "n_places", "text_id", "text_key"])
    return run


def _stretches_of(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            held = Windows(batch.column("text"), window)
            starts, ends = held.runs()
            wanted = np.isin(held.phrases[held.at[starts]], batch.column("phrases").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            starts, ends = starts[wanted], ends[wanted] + window - 1
            text, at = held.text[starts], held.at[starts]
            keys = mix(spans_hash(held.values, starts, ends) ^ (ends - starts).astype(np.uint64))
            first = np.zeros(len(keys), bool)           # equal stretches of a batch carry their content once
            first[np.unique(keys, return_index=True)[1]] = True
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.phrases[at].view(np.int64)), pa.array(keys.view(np.int64)),
                 pa.array([held.data[a:b].tobytes() if f else None for a, b, f in zip(starts, ends, first)], pa.binary()),
                 pa.array((at - starts).astype(np.int32)), batch.column("text_id").take(rows), batch.column("text_key").take(rows),
                 pa.array((starts - held.offsets[text]).astype(np.int32))],
                names=["phrase", "content_key", "content", "shift", "text_id", "text_key", "start"])
    return run


def _compare(window: int):
    def results(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        text, offsets = text_bytes(rows.column("content").chunk(0))
        group = np.unique(rows.column("phrase").to_numpy(), return_inverse=True)[1]
        found = repeated_starts(text, offsets, rows.column("shift").to_numpy().astype(np.int64), group, window)
        edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0))     # a run ends before its string does
        first, last = edges[::2], edges[1::2] - 1
        row = np.searchsorted(offsets, first, "right") - 1
        chosen = rows.select(["phrase", "content_key"]).take(pa.array(row)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() for c in chosen.columns), pa.array((first - offsets[row]).astype(np.int32)), pa.array((last - offsets[row]).astype(np.int32))],
            names=["phrase", "content_key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "content"):
            phrase = batch.column("phrase").to_numpy()
            if size >= COLLECTION:          # a phrase's stretches stay together
                last = held[-1].column("phrase")[-1].as_py()
                cut = int(np.searchsorted(phrase != last, True))
                if cut < len(phrase):
                    yield results([*held, batch.slice(0, cut)])
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch.column("content").nbytes
        if held:
            yield results(held)
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pa.RecordBatch.from_arrays([batch.column("row").field("text"), *batch.columns], names=["text", *batch.schema.names])
            for part in slices(iter([parts]), "text"):
                out = []
                for text, runs, copied in zip(part.column("text"), part.column("runs"), part.column("copied")):
                    data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                    change = np.zeros(len(data) + 1, np.int64)
                    if copied.as_py() and len(data) >= window:
                        change[0] = 1
                    for r in runs.as_py() or ():
                        change[r["first"]] += 1
                        change[r["last"] + window] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
                sizes, removed, spans, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                    names=["row", "n_bytes", "n_removed", "n_spans", "kept_bytes"])
    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``window`` bytes found in two places; one row per row of ``docs``.

    ``docs`` needs ``text``, and ``doc_id`` to tell rows apart; other columns pass through.  Returns
    ``row`` (a struct of the columns given), ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept_bytes``, which may begin or end within a character.  Places may overlap and lie in one text;
    they never cross texts.  A repeated row is another place, so both lose their text if it is long enough.  A null text is empty.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"window must be at least {2 * PHRASE} bytes")
    rows = as_rows(docs)
    text_id, key = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-(1 << 63))), F.xxhash64("row.text")
    texts = rows.where("row.text IS NOT NULL").select(text_id.alias("text_id"), key.alias("text_key"), F.col("row.text").alias("text"))
    names = ["text_id", "text_key"]

    holders = saved(texts.select(*names, F.sha2("text", 256).alias("digest")), "text-keys")
    first = holders.groupBy("digest").agg(F.min("text_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copied = holders.join(first, "digest").select(*names, (F.col("text_id") > F.col("first_id")).alias("later")).distinct()
    later = copied.where("later").select(*names)

    sampled = saved(texts.mapInArrow(_phrases_of(window), "phrase long, n_places long, text_id long, text_key long"), "phrases")
    sampled = sampled.join(later, names, "left_anti")
    twice = sampled.groupBy("phrase").agg(F.sum("n_places").alias("n")).where("n > 1").select("phrase")
    wanted = sampled.join(twice, "phrase").groupBy(*names).agg(F.collect_set("phrase").alias("phrases"))
    stretches = saved(texts.join(wanted, names).mapInArrow(
        _stretches_of(window), "phrase long, content_key long, content binary, shift int, text_id long, text_key long, start int"), "stretches")

    alike = ["phrase", "content_key"]
    contents = saved(stretches.groupBy(*alike).agg(F.count("*").alias("n"), F.min(F.when(F.col("content").isNotNull(), F.struct(*names, "start"))).alias("at"), F.max(F.length("content")).alias("size")), "contents")
    open_phrases = contents.groupBy("phrase").agg(F.min("n").alias("least")).where("least = 1").select("phrase")
    compared = (stretches.join(contents.join(open_phrases, "phrase").select("at.*", *alike), [*alike, *names, "start"], "left_semi")
                .select(*alike, "content", "shift").repartition("phrase").sortWithinPartitions("phrase")
                .mapInArrow(_compare(window), "phrase long, content_key long, first int, last int"))
    whole = contents.where("n > 1").select(*alike, F.lit(0).alias("first"), (F.col("size") - window).alias("last"))
    runs = (stretches.select(*alike, *names, "start").join(compared.unionByName(whole), alike)
            .groupBy(*names).agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("runs")))
    gone = (runs.join(copied.select(*names).distinct().withColumn("copied", F.lit(True)), names, "full")
            .withColumnsRenamed({"text_id": "gone_id", "text_key": "gone_key"}))
    out = rows.join(gone, (text_id == F.col("gone_id")) & (key == F.col("gone_key")), "left").select("row", "runs", "copied")
    schema = out.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_bytes", "binary")
    return out.mapInArrow(_cut(window), schema)


def repeated_strings(spark, data_dir: str) -> DataFrame:
    """Bytes of each document, how many lie in 400-byte strings found elsewhere too, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
