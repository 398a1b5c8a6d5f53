"""Euclidean k-means over counted box sizes.

Equal sizes are one row with a count, so a size that half of all boxes have costs one row a pass and no task
holds more of it than another.  MLlib fits the weighted sizes; a few last passes then make every center the
exact mean of its boxes.  These serve all numbers of centers at once: a pass reads the sizes once, sums them by
the nearest center of every fit, and brings back one row for each center.  Centers travel with the task, not in
the plan, so no pass compiles new code.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.session import work_dir

MAX_PASSES = 1000
SETTLED = 1e-12             # largest move of a center, as a fraction of the image, that counts as none
MAX_ITERATIONS = 100        # of MLlib's fit, before the last passes
PARTITION_SIZES = 200_000

Fits = dict[Any, np.ndarray]        # (centers, 2) by any key


def counted_sizes(points: DataFrame) -> DataFrame:
    """Distinct (width_x, width_y) with their count ``n``, in a layout that the sizes alone decide: seeded fits repeat exactly."""
    work_dir(points.sparkSession)
    sizes = points.where("width_x is not null and width_y is not null").groupBy("width_x", "width_y").agg(F.count("*").alias("n")).checkpoint()
    return sizes.repartition(sizes.count() // PARTITION_SIZES + 1, "width_x", "width_y").sortWithinPartitions("width_x", "width_y").checkpoint()


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest center (ties: the lowest) and the squared distance to it."""
    squared = ((points[:, None, :] - centers) ** 2).sum(2)
    index = squared.argmin(1)
    return index, squared[np.arange(len(points)), index]


SUMS = "fit int, center int, n long, w double, h double, squared double, far double, far_w double, far_h double"


def center_sums(sizes: DataFrame, fits: Fits) -> dict[Any, dict[int, tuple]]:
    """For every fit, its centers that have points: (n, mean w, mean h, sum of squared distances, farthest point)."""
    keys = [*fits]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, h, n = (batch.column(c).to_numpy() for c in ("width_x", "width_y", "n"))
            points, rows = np.stack([w, h], 1), []
            for fit, key in enumerate(keys):
                index, squared = nearest(points, fits[key])
                for center in np.unique(index):
                    own = index == center
                    far = int(np.flatnonzero(own)[squared[own].argmax()])
                    rows.append((fit, int(center), int(n[own].sum()), float(n[own] @ w[own]), float(n[own] @ h[own]), float(n[own] @ squared[own]),
                                 float(squared[far]), float(w[far]), float(h[far])))
            if rows:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names=["fit", "center", "n", "w", "h", "squared", "far", "far_w", "far_h"]).cast(
                    pa.schema([("fit", pa.int32()), ("center", pa.int32()), ("n", pa.int64()), *((c, pa.float64()) for c in ("w", "h", "squared", "far", "far_w", "far_h"))]))

    sums = sizes.mapInArrow(run, SUMS).groupBy("fit", "center").agg(
        *(F.sum(c).alias(c) for c in ("n", "w", "h", "squared")), F.max(F.struct("far", "far_w", "far_h")).alias("far"))
    out: dict[Any, dict[int, tuple]] = {key: {} for key in keys}
    for r in sums.collect():
        out[keys[r.fit]][r.center] = (r.n, r.w / r.n, r.h / r.n, r.squared, tuple(r.far))
    return out


def seeded_centers(sizes: DataFrame, k: int, seed: int) -> np.ndarray:
    """Centers by MLlib's k-means over the counted sizes; one that loses its points or k = 1 is left to ``settle``."""
    if k == 1:
        return np.array([sizes.select("width_x", "width_y").first()], float).reshape(-1, 2)
    vectors = VectorAssembler(inputCols=["width_x", "width_y"], outputCol="features").transform(sizes)
    return np.array(KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=SETTLED, weightCol="n").fit(vectors).clusterCenters())


def in_order(centers: np.ndarray) -> np.ndarray:
    """Centers by area, then width; ties between equally near centers go to the first."""
    return centers[np.lexsort((centers[:, 0], centers[:, 0] * centers[:, 1]))]


def settle(sizes: DataFrame, fits: Fits) -> dict[Any, tuple[np.ndarray, list[int], float]]:
    """Move every fit's centers to the mean of their points until none moves: (centers, points of each, sum of squared distances).

    A center without points moves to the point farthest from its center, if any point is off its center.
    """
    moving = {key: in_order(c) for key, c in fits.items()}
    done: dict[Any, tuple[np.ndarray, list[int], float]] = {}
    for _ in range(MAX_PASSES):
        for key, found in center_sums(sizes, moving).items():
            old = moving[key]
            new = old.copy()
            far = sorted((x[4] for x in found.values() if x[4][0] > 0), reverse=True)
            moved = False
            for i in range(len(old)):
                if i in found:
                    new[i] = found[i][1:3]
                elif far:
                    new[i], moved = far.pop(0)[1:], True
            if not moved and np.abs(new - old).max(initial=0) <= SETTLED:
                done[key] = old, [found[i][0] if i in found else 0 for i in range(len(old))], sum(x[3] for x in found.values())
                del moving[key]
            else:
                moving[key] = in_order(new)
        if not moving:
            return done
    raise RuntimeError(f"k-means has not settled after {MAX_PASSES} passes")
