"""Anchor jobs: read and normalize anchor files, assign and score boxes, fit and sweep k-means.

Points are the sizes ``(width_x, width_y)`` of the prepared boxes.  The fitting
jobs iterate over the same points, so the distinct sizes and their counts are kept once in the work
folder (a reliable checkpoint) and every pass reads that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.operators import anchors as AO
from detectframe.operators.mixture import fit_mixture
from detectframe.plans.preparation import prepared_boxes, unnumbered_boxes
from detectframe.plans.scoring import ANCHORS_CTE
from detectframe.plans.sql import PREPARED_CTE
from detectframe.session import finish_run, output_path
from detectframe.sources import anchors as AN
from detectframe.sources.tables import Tables

DEFAULT_FILE = "anchors_k5.txt"


def read_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor file as (anchor_idx, width, height) rows, invalid files flagged."""
    return AN.read_anchors(Tables(spark, data_dir).anchor_files)


def normalize_anchors(spark: SparkSession, data_dir: str, grid_w: int = 13, grid_h: int = 13) -> DataFrame:
    """Valid anchors as fractions of the image (grid-unit files divided by the grid)."""
    return AN.normalize_anchors(read_anchors(spark, data_dir), grid_w, grid_h)


def anchor_set(spark: SparkSession, data_dir: str, file_name: str) -> list[tuple[float, float]]:
    """The normalized anchors of one file, in index order (a handful of numbers)."""
    rows = (normalize_anchors(spark, data_dir).where(F.col("file_name") == file_name)
            .orderBy("anchor_idx").collect())
    if not rows:
        raise ValueError(f"no valid anchor file {file_name!r}")
    return [(r.anchor_w, r.anchor_h) for r in rows]


def box_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the prepared boxes (with their keys)."""
    return prepared_boxes(spark, data_dir).select("image_name", "object_idx", "width_x", "width_y")


def assign_anchors(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_FILE) -> DataFrame:
    """Each prepared box with its nearest anchor of one anchor file."""
    return AO.assign_anchors(box_sizes(spark, data_dir), anchor_set(spark, data_dir, file_name))


def anchor_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of every valid anchor file against the prepared box sizes."""
    rows = normalize_anchors(spark, data_dir).orderBy("file_name", "anchor_idx").collect()
    sets: dict[str, list[tuple[float, float]]] = {}
    for r in rows:
        sets.setdefault(r.file_name, []).append((r.anchor_w, r.anchor_h))
    return AO.anchor_mse(unnumbered_boxes(spark, data_dir), sets)


def squared_silhouette(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_FILE) -> DataFrame:
    """Silhouette, over squared distances, of the box sizes clustered by nearest anchor of one file (one row)."""
    n, score = AO.silhouette(unnumbered_boxes(spark, data_dir), anchor_set(spark, data_dir, file_name))
    schema = "file_name string, n_clusters int, silhouette double"
    return spark.createDataFrame([(file_name, int(n), score)], schema)


FIT_SCHEMA = T.StructType([T.StructField("anchor_idx", T.IntegerType()), T.StructField("anchor_w", T.DoubleType()),
                           T.StructField("anchor_h", T.DoubleType()), T.StructField("n_points", T.LongType())])


def fit_anchors(spark: SparkSession, data_dir: str, k: int = 5, seed: int = AO.DEFAULT_SEED) -> DataFrame:
    """k anchor sizes by seeded Euclidean k-means, numbered by area then width."""
    centers = AO.fit_anchors(unnumbered_boxes(spark, data_dir), k, seed)
    return spark.createDataFrame([(i, w, h, int(n)) for i, (w, h, n) in enumerate(centers)], FIT_SCHEMA)


SWEEP_SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("anchor_idx", T.IntegerType()),
                             T.StructField("anchor_w", T.DoubleType()), T.StructField("anchor_h", T.DoubleType()),
                             T.StructField("mse", T.DoubleType())])


def sweep_frame(spark: SparkSession, data_dir: str, seed: int = AO.DEFAULT_SEED) -> DataFrame:
    curve = AO.sweep_anchors(unnumbered_boxes(spark, data_dir), range(1, 11), seed)
    rows = [(c["k"], i, w, h, c["mse"]) for c in curve for i, (w, h, _) in enumerate(c["centers"])]
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def sweep_anchors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  seed: int = AO.DEFAULT_SEED) -> DataFrame:
    """k-means for k = 1..10: writes one anchor file per k and returns every set with its error."""
    sweep = sweep_frame(spark, data_dir, seed)
    folder = output_path(spark, "anchor_sets", out_dir)
    AN.write_anchor_sets(sweep, folder)
    finish_run(spark, folder)
    return sweep


def write_anchors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sweep's anchor sets written as one text file per k, then read back."""
    folder = output_path(spark, "anchor_sets", out_dir)
    AN.write_anchor_sets(sweep_frame(spark, data_dir), folder)
    finish_run(spark, folder)
    return AN.read_anchor_sets(spark, folder)


MIXTURE_SCHEMA = ("anchor_idx int, anchor_w double, anchor_h double, weight double, var_w double, var_h double, cov_wh double, "
                  "mean_log_likelihood double")


def mixture_anchors(spark: SparkSession, data_dir: str, k: int = 5, seed: int = AO.DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """k anchors as the means of a normal mixture over the box sizes, also written as an anchor file."""
    mixture, log_likelihood = fit_mixture(unnumbered_boxes(spark, data_dir), k, seed)
    columns = (mixture.w, mixture.h, mixture.weight, mixture.var_w, mixture.var_h, mixture.cov)
    found = spark.createDataFrame([(i, *map(float, row), log_likelihood) for i, row in enumerate(zip(*columns))], MIXTURE_SCHEMA)
    folder = output_path(spark, "mixture_anchors", out_dir)
    AN.write_anchor_sets(found.withColumn("k", F.lit(k)), folder)
    finish_run(spark, folder)
    return found


READ_ANCHORS_SQL = f"WITH {ANCHORS_CTE} SELECT file_name, anchor_idx, anchor_w, anchor_h, grid_units, valid FROM anchors_read"

NORMALIZE_ANCHORS_SQL = f"WITH {ANCHORS_CTE} SELECT file_name, anchor_idx, anchor_w, anchor_h FROM anchors"

ASSIGN_ANCHORS_SQL = f"""
WITH {ANCHORS_CTE}, {PREPARED_CTE},
d AS (
  SELECT p.image_name, p.object_idx, a.anchor_idx,
         (p.width_x - a.anchor_w) * (p.width_x - a.anchor_w) + (p.width_y - a.anchor_h) * (p.width_y - a.anchor_h)
           AS squared_distance
  FROM prepared p JOIN anchors a ON a.file_name = '{DEFAULT_FILE}')
SELECT image_name, object_idx, arg_min(anchor_idx, {{'d': squared_distance, 'i': anchor_idx}}) AS anchor_idx,
       min(squared_distance) AS squared_distance
FROM d GROUP BY image_name, object_idx
"""

ANCHOR_MSE_SQL = f"""
WITH {ANCHORS_CTE}, {PREPARED_CTE},
d AS (
  SELECT a.file_name, p.image_name, p.object_idx,
         min((p.width_x - a.anchor_w) * (p.width_x - a.anchor_w)
             + (p.width_y - a.anchor_h) * (p.width_y - a.anchor_h)) AS d2
  FROM prepared p JOIN anchors a ON true GROUP BY a.file_name, p.image_name, p.object_idx),
n AS (SELECT file_name, CAST(count(*) AS INTEGER) AS n_anchors FROM anchors GROUP BY file_name)
SELECT d.file_name, n.n_anchors, sum(d2) / (count(*) * 2e0) AS mse FROM d JOIN n USING (file_name)
GROUP BY d.file_name, n.n_anchors
"""
