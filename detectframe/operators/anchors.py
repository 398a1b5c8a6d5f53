"""Anchor boxes: nearest-anchor assignment, error, silhouette and k-means fitting.

Points are box sizes ``(width_x, width_y)``.  Anchor sets are tiny (at most a
few dozen sizes), so they travel inside the plan as literal arrays: assigning a
point is a projection (``array_min`` over its distances to every anchor, ties to
the lower index).  k-means itself is in ``clustering``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.operators import clustering as C

DEFAULT_SEED = 285


def _anchor_array(anchors: Sequence[tuple[float, float]]) -> Column:
    return F.array(*[F.struct(F.lit(float(w)).alias("w"), F.lit(float(h)).alias("h")) for w, h in anchors])


def nearest_anchor(w: Column, h: Column, anchors: Column) -> Column:
    """``struct(squared_distance, anchor_idx)`` of the nearest anchor; ties go to the lower index."""
    d = F.transform(anchors, lambda a, i: F.struct(
        ((w - a["w"]) * (w - a["w"]) + (h - a["h"]) * (h - a["h"])).alias("squared_distance"),
        i.cast("int").alias("anchor_idx")))
    return F.array_min(d)


def assign_anchors(points: DataFrame, anchors: Sequence[tuple[float, float]],
                   keys: Sequence[str] = ("image_name", "object_idx")) -> DataFrame:
    """Each point with the index of its nearest anchor and the squared distance to it."""
    n = nearest_anchor(F.col("width_x"), F.col("width_y"), _anchor_array(anchors))
    return points.select(*keys, n["anchor_idx"].alias("anchor_idx"), n["squared_distance"].alias("squared_distance"))


def anchor_mse(points: DataFrame, anchor_sets: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """Per anchor set: ``n_anchors`` and ``sum(squared distance to nearest) / (2 n)``.

    Every point is scored against every set in one pass; the sets are a
    bounded literal array, so the expansion is points x sets.
    """
    sets = F.array(*[F.struct(F.lit(name).alias("file_name"), _anchor_array(a).alias("anchors"))
                     for name, a in sorted(anchor_sets.items())])
    x = points.select("width_x", "width_y", F.explode(sets).alias("s"))
    n = nearest_anchor(F.col("width_x"), F.col("width_y"), F.col("s")["anchors"])
    return (x.select(F.col("s")["file_name"].alias("file_name"),
                     F.size(F.col("s")["anchors"]).alias("n_anchors"), n["squared_distance"].alias("d2"))
            .groupBy("file_name", "n_anchors")
            .agg(F.try_divide(F.sum("d2"), F.count(F.lit(1)) * F.lit(2.0)).alias("mse"))
            .select("file_name", F.col("n_anchors").cast("int").alias("n_anchors"), "mse"))


def silhouette(points: DataFrame, anchors: Sequence[tuple[float, float]]) -> tuple[int, float | None]:
    """Silhouette of the nearest-anchor clustering, by Spark's one-pass evaluator.

    Spark's evaluator uses squared Euclidean distances, which decompose into
    per-cluster sums, so the score costs one pass instead of every pair of
    points.  Returns ``(non-empty clusters, silhouette)``; with fewer than two
    clusters the silhouette is undefined (None).
    """
    n = nearest_anchor(F.col("width_x"), F.col("width_y"), _anchor_array(anchors))
    labelled = points.select("width_x", "width_y", n["anchor_idx"].cast("double").alias("prediction"))
    n_clusters = labelled.select("prediction").distinct().count()
    if n_clusters < 2:
        return n_clusters, None
    vec = VectorAssembler(inputCols=["width_x", "width_y"], outputCol="features").transform(labelled)
    score = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                metricName="silhouette", distanceMeasure="squaredEuclidean").evaluate(vec)
    return n_clusters, float(score)


def _fits(sizes: DataFrame, ks: Sequence[int], seed: int) -> dict[int, tuple[np.ndarray, list[int], float]]:
    """A settled fit for each k; with fewer distinct sizes than k, the last center is repeated without points."""
    if sizes.isEmpty():
        raise ValueError("no box sizes to fit")
    fits = C.settle(sizes, {k: C.seeded_centers(sizes, k, seed) for k in ks})
    return {k: (np.concatenate([c, np.repeat(c[-1:], k - len(c), axis=0)]), [*n, *[0] * (k - len(c))], squared) for k, (c, n, squared) in fits.items()}


def fit_anchors(points: DataFrame, k: int, seed: int = DEFAULT_SEED) -> list[tuple[float, float, int]]:
    """Euclidean k-means on ``(width_x, width_y)`` from a seeded start, settled to a fixed point.

    Returns ``(anchor_w, anchor_h, n_points)`` ordered by area, then width.  Seed and points alone decide
    the result, however the points are partitioned.
    """
    centers, counts, _ = _fits(C.counted_sizes(points), [k], seed)[k]
    return [(w, h, n) for (w, h), n in zip(centers.tolist(), counts)]


def sweep_anchors(points: DataFrame, ks: Sequence[int] = range(1, 11), seed: int = DEFAULT_SEED) -> list[dict]:
    """k-means for every k; the error curve never rises by more than 1%.

    Where a fit's error is more than 1% above the previous k's, the previous centers and the point farthest
    from them are settled instead, which never raises the error.  Returns one dict per k with ``centers`` and ``mse``.
    """
    sizes = C.counted_sizes(points)
    fits = _fits(sizes, ks, seed)
    n = sum(fits[ks[0]][1])
    for before, k in zip(ks, ks[1:]):
        if fits[k][2] > 1.01 * fits[before][2] and k == before + 1:
            centers = fits[before][0]
            _, w, h = max(x[4] for x in C.center_sums(sizes, {k: centers})[k].values())
            fits[k] = C.settle(sizes, {k: np.concatenate([centers, [[w, h]]])})[k]
    return [{"k": k, "centers": [(w, h, m) for (w, h), m in zip(fits[k][0].tolist(), fits[k][1])], "mse": fits[k][2] / (2.0 * n)} for k in ks]
