"""Exact top-k search by inner product, over vectors in order of length.

Queries come in blocks of bounded size.  Each task holds one block and goes through its share of the
vectors from the longest to the shortest.  An upper bound on each score comes from Cauchy-Schwarz: first
from the lengths alone, then from the leading coordinates after a rotation (from an SVD, so that these
carry most of the length) plus the lengths of the rests.  Only pairs whose bound reaches the query's k-th best
score so far are scored in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detectframe.llm.storage import saved

QUERY_BLOCK = 2_048
VECTOR_BLOCK = 1_024


def scaled_integers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, parts, length) with floor(scale * x) for every component x; null, partly null and non-finite vectors left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts"))
            .withColumn("length", F.sqrt(F.aggregate("parts", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))))


def matrix(parts: pa.Array, width: int) -> np.ndarray:
    """Rows of integers, the shorter ones filled with zeros, the longer ones cut where no query has a component."""
    sizes = np.diff(parts.offsets.to_numpy())
    values = parts.flatten().to_numpy()
    row = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(parts), width), np.int64)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


class Best:
    """The k best (score, vec_id) of each query so far; ties go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.query, self.score, self.id = k, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.full(n, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        query, score, vec_id = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, vec_id)))
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.least[query[full]] = score[full]
        top = rank < self.k
        self.query, self.score, self.id = query[top], score[top], vec_id[top]


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int, lead: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = np.linalg.svd(queries.astype(float), full_matrices=True)[2].T if len(queries) < 4 * queries.shape[1] else \
            np.linalg.eigh(queries.T.astype(float) @ queries)[1][:, ::-1]
        turned = queries @ rotation
        lengths, rests = np.linalg.norm(turned, axis=1), np.linalg.norm(turned[:, lead:], axis=1)
        best = Best(len(queries), k)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(at, VECTOR_BLOCK)
                length, ids = part.column("length").to_numpy(), part.column("vec_id").to_numpy()
                longest = length.max()      # a task may read several sorted files one after the other
                slack = 1 + 1e-9 * longest * lengths
                open_ = np.flatnonzero(longest * lengths + slack >= best.least)
                if not len(open_):
                    continue
                vectors = matrix(part.column("parts"), queries.shape[1])
                moved = vectors @ rotation
                bound = moved[:, :lead] @ turned[open_, :lead].T + np.outer(np.linalg.norm(moved[:, lead:], axis=1), rests[open_])
                row, column = np.nonzero((bound + slack[open_] >= best.least[open_]) & (ids[:, None] != query_ids[open_]))
                for begin in range(0, len(row), 1 << 18):
                    r, q = row[begin: begin + (1 << 18)], open_[column[begin: begin + (1 << 18)]]
                    best.add(q, np.einsum("ij,ij->i", vectors[r], queries[q]), ids[r])
        if len(best.query):
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[best.query]), pa.array(best.id), pa.array(best.score)], names=["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, lead: int = 16) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of the largest inner product with each query.

    Both tables are those of ``scaled_integers``.  Vectors of a query's own id are left out; ties go to the
    smaller id.  Missing components count as zero.  A repeated query id counts once, with its smallest
    vector; repeated vectors count each.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    unique = queries.groupBy("vec_id").agg(F.min("parts").alias("parts"))
    n_blocks = -(-unique.count() // QUERY_BLOCK)
    stored = vectors.repartition("vec_id").sortWithinPartitions(F.desc("length"))
    if n_blocks > 1:        # every block reads both tables
        unique, stored = saved(unique, "top-k-queries"), saved(stored, "top-k-vectors")
    found = []
    for block in range(2 * n_blocks):        # twice as many, so that hashing rarely overfills one
        rows = unique.where(F.pmod(F.xxhash64("vec_id"), F.lit(2 * n_blocks)) == block).toArrow() if n_blocks > 1 else unique.toArrow() if block == 0 else None
        if rows is None or not rows.num_rows:
            continue
        parts = rows.column("parts").combine_chunks()
        width = max(1, int(np.diff(parts.offsets.to_numpy()).max()))
        search = _search(rows.column("vec_id").to_numpy(), matrix(parts, width), k, min(lead, width))
        hits = stored.mapInArrow(search, "query_id long, vec_id long, score long")
        found.append(saved(hits, "top-k") if n_blocks > 1 else hits)
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 10 embeddings closest by inner product to every hundredth one."""
    vectors = scaled_integers(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
