"""Anchor boxes from a mixture of normal distributions over counted box sizes.

k-means cuts long, narrow clusters of sizes into round pieces; a mixture with full covariances keeps them whole.
MLlib fits the weighted sizes; a few last passes of expectation-maximization then settle the mixture.  A pass reads the counted sizes once, sums each component's
share of every size inside the tasks, and brings back one row for each component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.operators import clustering as C

VARIANCE_ADDED = 1e-6       # to both variances in each pass, so that a component can't shrink to one repeated size
SETTLED = 2e-5              # largest change of any value in a pass that counts as none
MAX_PASSES = 2000
MAX_ITERATIONS = 500        # of MLlib's fit, before the last passes
SUMS = ("mass", "w", "h", "ww", "hh", "wh", "log_density")


@dataclass
class Mixture:
    """One entry for each component."""
    weight: np.ndarray
    w: np.ndarray
    h: np.ndarray
    var_w: np.ndarray
    var_h: np.ndarray
    cov: np.ndarray

    def log_shares(self, w: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Log of weight times density of each component at each size."""
        dw, dh = w[:, None] - self.w, h[:, None] - self.h
        det = self.var_w * self.var_h - self.cov ** 2
        distance = (self.var_h * dw ** 2 - 2 * self.cov * dw * dh + self.var_w * dh ** 2) / det
        return np.log(self.weight) - np.log(2 * np.pi) - (np.log(det) + distance) / 2


def one_pass(sizes: DataFrame, mixture: Mixture) -> tuple[Mixture, float]:
    """The mixture after one step of expectation-maximization, and the mean log density of the points before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, h, n = (batch.column(c).to_numpy() for c in ("width_x", "width_y", "n"))
            shares = mixture.log_shares(w, h)
            total = np.logaddexp.reduce(shares, axis=1)
            held = np.exp(shares - total[:, None]) * n[:, None]
            # Sums are taken around each component's old center, which keeps small variances exact.
            dw, dh = w[:, None] - mixture.w, h[:, None] - mixture.h
            sums = [held.sum(0), *((held * x).sum(0) for x in (dw, dh, dw ** 2, dh ** 2, dw * dh)), np.full(len(mixture.w), n @ total)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mixture.w), dtype=np.int32)), *map(pa.array, sums)], names=["component", *SUMS])

    rows = (sizes.mapInArrow(run, "component int, " + ", ".join(f"{c} double" for c in SUMS))
            .groupBy("component").agg(*(F.sum(c).alias(c) for c in SUMS)).orderBy("component").collect())
    mass, w, h, ww, hh, wh, log_density = np.array([r[1:] for r in rows]).T
    w, h, ww, hh, wh = (x / mass for x in (w, h, ww, hh, wh))
    after = Mixture(mass / mass.sum(), mixture.w + w, mixture.h + h, ww - w ** 2 + VARIANCE_ADDED, hh - h ** 2 + VARIANCE_ADDED, wh - w * h)
    return after, float(log_density[0] / mass.sum())


def start(sizes: DataFrame, k: int, seed: int) -> Mixture:
    """A mixture near its optimum, by MLlib; by k-means where that has nothing to weigh up: one component, or one for each size."""
    if k == 1 or k == sizes.count():
        centers, counts, squared = C.settle(sizes, {k: C.seeded_centers(sizes, k, seed)})[k]
        n = np.array(counts, float)
        spread = np.full(k, squared / n.sum() / 2 + VARIANCE_ADDED)
        return Mixture(n / n.sum(), *centers.T, spread, spread, np.zeros(k))
    vectors = VectorAssembler(inputCols=["width_x", "width_y"], outputCol="features").transform(sizes).cache()
    tolerance = 1e-9 * sizes.agg(F.sum("n")).first()[0]
    fitted = GaussianMixture(k=k, seed=seed, weightCol="n", tol=tolerance, maxIter=MAX_ITERATIONS).fit(vectors)
    vectors.unpersist()
    rows = fitted.gaussiansDF.collect()
    means, covs = np.array([r["mean"].toArray() for r in rows]), np.array([r["cov"].toArray() for r in rows])
    weights = np.maximum(fitted.weights, 1e-9)
    return Mixture(weights / weights.sum(), *means.T, covs[:, 0, 0] + VARIANCE_ADDED, covs[:, 1, 1] + VARIANCE_ADDED, covs[:, 0, 1])


def fit_mixture(points: DataFrame, k: int, seed: int) -> tuple[Mixture, float]:
    """A settled mixture of ``k`` components over (width_x, width_y), ordered by area, then width, and its mean log density.

    Sizes of zero or less, NaN and null take no part.  With fewer than ``k`` distinct sizes there is a component for each.
    """
    sizes = C.counted_sizes(points.where("width_x > 0 AND width_y > 0 AND NOT isnan(width_x) AND NOT isnan(width_y)"))
    k = min(k, sizes.count())
    if not k:
        raise ValueError("no box sizes to fit")
    mixture = start(sizes, k, seed)
    for _ in range(MAX_PASSES):
        after, log_density = one_pass(sizes, mixture)
        if max(np.abs(a - b).max() for a, b in zip(astuple(after), astuple(mixture))) <= SETTLED:
            order = np.lexsort((mixture.w, mixture.w * mixture.h))
            return Mixture(*(x[order] for x in astuple(mixture))), log_density
        mixture = after
    raise RuntimeError(f"the mixture has not settled after {MAX_PASSES} passes")
