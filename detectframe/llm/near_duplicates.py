"""Groups of near-equal documents, by MinHash with tensored banding.

A document is the set of its word shingles.  It gets two short lists of keys, each key made of ``ROWS``
minhashes, and is entered in one table for every pair of a left and a right key: ``KEYS`` squared tables
for 2 * ``KEYS`` keys, so the minhashes needed grow with the square root of the number of tables.  A pair
of similarity 0.8 meets in at least one table with probability 0.998, closer pairs more surely.

Documents that meet are joined to candidate groups.  Within a group, full sets are compared block by
block, and only confirmed links count.  Equal sets take part once.  A large group is dealt out by pairs of
blocks over many tasks, so none has to hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.llm.components import connected_components
from detectframe.llm.rolling import BASE, Words, mix, slices, windows_hash
from detectframe.llm.storage import saved

KEYS, ROWS = 10, 3
BLOCK_DOCUMENTS = 512
FACTORS = mix(np.arange(1, 2 * KEYS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, text by text in rising order, and where each text's begin."""
    words = Words(column, lower=True)
    whole = words.whole(length)
    text, shingles = words.text_of(len(whole))[whole], windows_hash(words.hashes, length)[whole]
    for short in np.flatnonzero((words.counts > 0) & (words.counts < length)):     # all of its words are one shingle
        own = words.hashes[words.first[short]: words.first[short + 1]]
        text, shingles = np.append(text, short), np.append(shingles, windows_hash(own, len(own)) ^ BASE)
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _signatures(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_sets(batch.column("text"), length)
            sizes = np.diff(offsets)
            held = np.flatnonzero(sizes)
            least = np.zeros((len(FACTORS), batch.num_rows), np.uint64)
            for i, factor in enumerate(FACTORS if len(held) else ()):
                least[i, held] = np.minimum.reduceat(shingles * factor, offsets[:-1][held])
            keys = np.zeros((batch.num_rows, 2 * KEYS), np.uint64)
            for i in range(2 * KEYS):
                for row in least[i * ROWS: (i + 1) * ROWS]:
                    keys[:, i] = mix(keys[:, i] * BASE + row)
            sketch = (least >> np.uint64(56)).astype(np.uint8).T.copy()
            lists = lambda k: pa.FixedSizeListArray.from_arrays(pa.array(k.reshape(-1).view(np.int64)), KEYS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes.astype(np.int64)),
                 pa.array(_sums(mix(shingles), offsets).view(np.int64)), pa.array(_sums(mix(shingles ^ BASE), offsets).view(np.int64)),
                 lists(keys[:, :KEYS].copy()), lists(keys[:, KEYS:].copy()), pa.array([x.tobytes() for x in sketch], pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "sum_a", "sum_b", "left_keys", "right_keys", "sketch"])
    return run


def _resembling(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("sketch", "other_sketch"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))
    return run


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b) of documents that meet in a table, each with the table entry's first document.

    Links between documents that share few minhashes are dropped: they'd join groups that have nothing in
    common.  The limit lies far below what a similar pair can show by chance.
    """
    entries = sets.select("doc_id", F.explode(F.flatten(F.transform(
        "left_keys", lambda a, i: F.transform("right_keys", lambda b, j: F.xxhash64(i * KEYS + j, a, b))))).alias("entry"))
    first = entries.groupBy("entry").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last").drop("last")
    met = entries.join(first, "entry").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    sketches = sets.select(F.col("doc_id").alias("a"), "sketch")
    return (met.join(sketches, "a").join(sketches.withColumnsRenamed({"a": "b", "sketch": "other_sketch"}), "b")
            .mapInArrow(_resembling(similarity / 2), "a long, b long"))


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_sets(batch.column("text"), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), batch.column("n_blocks"),
                 pa.array([shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())], names=["doc_id", "component", "n_blocks", "shingles"])
    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of the sets have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[token] > 1
    renamed = np.cumsum(counts > 1) - 1
    row, token = row[shared], renamed[token[shared]]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, step):     # a few thousand shingles at a time
        a, b = np.searchsorted(token, (low, low + step))
        held = np.zeros((len(sets), step), np.float32)
        held[row[a:b], token[a:b] - low] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    np.fill_diagonal(common, sizes)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _confirm(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        linked = similar([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        label = np.arange(len(ids))
        while True:         # each takes the smallest label among its links until none changes
            lower = np.where(linked, label, len(ids)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})
    return run


def confirmed_links(texts: DataFrame, groups: DataFrame, length: int, similarity: float) -> DataFrame:
    """Links that full sets confirm within each candidate group, as a forest: no more rows than documents."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("n_blocks"))
    members = groups.join(sizes, "component")
    sets = texts.join(members, ["doc_id", "text_key"]).select("doc_id", "component", "n_blocks", "text").mapInArrow(
        _sets(length), "doc_id long, component long, n_blocks int, shingles binary")
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    dealt = (sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("component", F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("last_block"), "doc_id", "shingles"))
    return dealt.groupBy("component", "first_block", "last_block").applyInArrow(_confirm(round(100 * similarity)), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are split at ASCII white
    space, A-Z in lower case.  A text with fewer than ``shingle_words`` words is one shingle; one without
    words, or null, has none and is linked with nothing.  Two documents are linked if their sets'
    intersection is at least ``similarity`` of their union.  ``component_id`` is the smallest doc_id
    reachable by links, ``kept`` whether that is the row's own.  Rows that share a doc_id are one document
    with all their links.  A row without doc_id is kept and links nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    signed = saved(texts.mapInArrow(_signatures(shingle_words),
                                    "doc_id long, text_key long, n_shingles long, sum_a long, sum_b long, left_keys array<long>, right_keys array<long>, sketch binary"),
                   "signatures")
    filled = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["sum_a", "sum_b", "n_shingles"]
    first = filled.groupBy(*same).agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    copies = filled.select("doc_id", *same).join(first, same).select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")).where("a <> b")
    sets = filled.join(first.select("first.*").distinct(), ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
    groups = connected_components(candidate_links(sets, similarity)).join(sets.select(F.col("doc_id").alias("node"), "text_key"), "node")
    links = confirmed_links(texts, groups.select(F.col("node").alias("doc_id"), "text_key", "component"), shingle_words, similarity)
    grouped = connected_components(links.unionByName(copies)).withColumnRenamed("node", "of_id")
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "text_key", "n_shingles").join(grouped, F.col("doc_id") == F.col("of_id"), "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other by their word pairs, and which one of each group to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=2).select("doc_id", "n_shingles", "component_id", "kept")
