"""Toxicity scores from character n-grams, learned from labelled documents.

Texts are sets of n-grams of characters (A-Z in lower case), hashed.  From labelled documents, each
n-gram gets the log ratio of its share among toxic documents to that among others (naive Bayes); the
ratios scale the features of a logistic regression.  Scoring is one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.llm.rolling import BYTE_VALUES, LOWER, slices, spans_hash, text_bytes
from detectframe.llm.storage import saved

LENGTHS = (4, 6)
BITS = 22


def ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the number of the text and the hashed n-gram at each place."""
    data, offsets = text_bytes(column)
    values = BYTE_VALUES[LOWER[data]]
    starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))      # the first byte of each character, and the end
    text = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(starts, offsets)))
    for n in LENGTHS:
        grams = (spans_hash(values, starts[:-n], starts[n:]) >> np.uint64(64 - BITS)).astype(np.int64)
        inside = text[: len(grams)] == text[n - 1: n - 1 + len(grams)]
        yield text[: len(grams)][inside], grams[inside]


def distinct(text: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(text << BITS | grams)
    return both >> BITS, both & ((1 << BITS) - 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        text, grams = distinct(*map(np.concatenate, zip(*ngrams(batch.column("text")))))
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams.astype(np.int32)))],
                                         names=["toxic", "grams"])


@dataclass
class Model:
    """Weights of the n-grams that count, and the score of a text without any."""
    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.grams] = self.weights
        found = [(text[held], grams[held]) for text, grams in ngrams(column) for held in [table[grams] != 0]]
        text, grams = distinct(*map(np.concatenate, zip(*found)))
        total = self.bias + np.bincount(text, table[grams], len(column))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(examples: DataFrame, max_features: int = 2_048, smoothing: float = 1.0,
          regularization: float = 0.001, toxic_weight: float = 5.0) -> Model:
    """Fit a model on (doc_id, text, toxic) rows.

    Uses the ``max_features`` n-grams that tell the classes apart best.  A toxic example counts as
    ``toxic_weight`` others, as missing one costs more than a false alarm.  ``cross_validated`` compares settings;
    a higher weight catches more, but blames texts without any known n-gram where many examples are toxic.  With one class only, every text
    gets that class's share (nearly 0 or 1); without examples, nearly 0.
    """
    sampled = saved(examples.mapInArrow(_features, "toxic int, grams array<int>"), "toxicity-features")
    sizes = {r.toxic: r.n for r in sampled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        share = (n_toxic + 0.5) / (n_toxic + n_other + 1) if n_toxic else 1e-6
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    p = (F.col("toxic_n") + smoothing) / (n_toxic + 2 * smoothing)
    q = (F.col("other_n") + smoothing) / (n_other + 2 * smoothing)
    pooled = (F.col("toxic_n") + F.col("other_n") + 2 * smoothing) / (n_toxic + n_other + 4 * smoothing)
    chosen = (sampled.select("toxic", F.explode("grams").alias("gram")).groupBy("gram")
              .agg(F.sum("toxic").alias("toxic_n"), F.sum(1 - F.col("toxic")).alias("other_n"))
              .select("gram", F.log(p / q).alias("ratio"), (F.abs(p - q) / F.sqrt(pooled * (1 - pooled))).alias("strength"))
              .orderBy(F.desc("strength"), "gram").limit(max_features).collect())
    grams = np.array(sorted(r.gram for r in chosen), np.int64)
    ratios = np.array([r.ratio for r in sorted(chosen, key=lambda r: r.gram)])

    def vector(held: list[int]) -> SparseVector:
        at = np.searchsorted(grams, held)
        at = at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] == held)]
        return SparseVector(len(grams), at, ratios[at])

    table = saved(sampled.select(F.col("toxic").cast("double").alias("label"), F.udf(vector, VectorUDT())("grams").alias("features"),
                                 F.when(F.col("toxic") == 1, toxic_weight).otherwise(1.0).alias("weight")), "toxicity-vectors")
    fitted = LogisticRegression(weightCol="weight", regParam=regularization, standardization=False, maxIter=60).fit(table)
    return Model(grams, fitted.coefficients.toArray() * ratios, float(fitted.intercept))


def _scored(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], names=["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: 0 to 1, higher where toxic is likelier.

    A null text is empty, a null doc_id is passed on, and repeated rows are scored each by itself.  No rows give no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(_scored(model), "doc_id long, score double")


def cross_validated(examples: DataFrame, settings: Sequence[dict], folds: int = 3) -> list[dict]:
    """How well models with each of the ``settings`` of ``train`` judge labelled documents that they didn't learn from.

    Every (doc_id, text, toxic) row is scored once for each setting, by a model of the other folds.  ``caught`` and ``blamed``
    are the shares of toxic and of other documents with a score of 0.5 or more; ``area`` is that under the ROC curve.
    """
    dealt = saved(examples.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(folds))), "toxicity-folds")
    known = dealt.select("doc_id", F.col("toxic").cast("double").alias("label")).distinct()
    out = []
    for chosen in settings:
        parts = [score_toxicity(dealt.where(F.col("fold") == f), train(dealt.where(F.col("fold") != f), **chosen)) for f in range(folds)]
        scored = saved(reduce(DataFrame.unionByName, parts).join(known, "doc_id"), "toxicity-scores")
        shares = scored.groupBy("label").agg(F.avg((F.col("score") >= 0.5).cast("double")).alias("share"))
        found = {r.label: r.share for r in shares.collect()}
        area = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
        out.append({**chosen, "caught": found.get(1.0), "blamed": found.get(0.0), "area": area})
    return out


def labelled_examples(docs: DataFrame, labels: DataFrame, max_documents: int = 16_000) -> DataFrame:
    """(doc_id, text, toxic) of labelled documents outside the held-out fifth, about ``max_documents`` at most."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").where(~held_out("doc_id")).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_documents / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")      # bounded by max_documents


def held_out(doc_id: str):
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(labelled_examples(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
