"""Model jobs: backbone features from photos, the detection head on cached features, head fitting."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.functions import head as H
from detectframe.functions.keys import normalize_key
from detectframe.operators import features as FE
from detectframe.operators import images as I
from detectframe.operators import models as M
from detectframe.plans.anchors import anchor_set
from detectframe.plans.assets import LATEST_CTE
from detectframe.plans.targets import run_row, training_targets_frame
from detectframe.session import finish_run, finish_stage, output_path
from detectframe.sources.tables import Tables

DEFAULT_MODEL = "resnet"
FIT_GRID = 3          # features come on a 3 x 3 grid: an input size of 96


def _features(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return M.usable_features(FE.latest_features(Tables(spark, data_dir).features), model_name)


def apply_head(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, n_anchors: int = 5,
               n_classes: int = 50, W: np.ndarray | None = None, b: np.ndarray | None = None) -> DataFrame:
    """Head logits per image, cell and anchor from cached features (default reproducible weights)."""
    if W is None or b is None:
        W, b = H.default_weights(M.FEATURE_CHANNELS, n_anchors * (5 + n_classes))
    return M.apply_head(_features(spark, data_dir, model_name), W, b, n_anchors, n_classes)


def fit_examples(spark: SparkSession, data_dir: str, model_name: str, seed: int, split: str, targets: DataFrame | None = None) -> DataFrame:
    """Feature arrays with their 3 x 3 grid targets for one split (of the given ``targets``, if they are built already)."""
    if targets is None:
        targets = training_targets_frame(spark, data_dir, FIT_GRID, seed)
    return M.training_table(_features(spark, data_dir, model_name), targets.where(F.col("split") == split))


def run_anchors(spark: SparkSession, data_dir: str, run) -> np.ndarray:
    anchors = anchor_set(spark, data_dir, run.anchor_file)[: run.n_anchors]
    return np.asarray(anchors, dtype=np.float64)


WEIGHTS_SCHEMA = T.StructType([T.StructField("row_idx", T.IntegerType()), T.StructField("col_idx", T.IntegerType()),
                               T.StructField("weight", T.DoubleType())])
REPORT_SCHEMA = T.StructType([T.StructField("iteration", T.IntegerType()), T.StructField("train_loss", T.DoubleType()),
                              T.StructField("valid_loss", T.DoubleType())])


def fit_head(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL, run_id: int | None = None,
             iterations: int = 25, n_classes: int = 50, out_dir: str | None = None, prepared: DataFrame | None = None) -> DataFrame:
    """Train the head alone on cached features of the training split; return its weights.

    The training and validation examples are written once into a new run folder under ``out_dir``
    (default ``<work dir>/fit_head``) so every iteration reads a fixed copy;
    ``report`` there holds the training and validation loss per iteration, ``weights`` the result.
    Rows: ``row_idx`` 0..channels-1 for W, -1 for the bias; ``col_idx`` the output.
    ``prepared`` are the prepared boxes, if a caller has saved them already.
    """
    run = run_row(spark, data_dir, run_id)
    root = output_path(spark, "fit_head", out_dir)
    targets = training_targets_frame(spark, data_dir, FIT_GRID, run.seed, prepared).checkpoint()      # both splits read it
    for split in ("train", "valid"):
        fit_examples(spark, data_dir, model_name, run.seed, split, targets).write.mode("errorifexists").parquet(f"{root}/{split}")
    train, valid = spark.read.parquet(f"{root}/train"), spark.read.parquet(f"{root}/valid")
    anchors = run_anchors(spark, data_dir, run)
    W, b, history = M.fit_head(train, valid, anchors, n_classes, iterations)
    spark.createDataFrame([(int(i), float(t), None if v is None else float(v)) for i, t, v in history],
                          REPORT_SCHEMA).write.mode("errorifexists").parquet(f"{root}/report")
    rows = [(int(i), int(j), float(W[i, j])) for i in range(W.shape[0]) for j in range(W.shape[1])]
    rows += [(-1, int(j), float(b[j])) for j in range(b.size)]
    spark.createDataFrame(rows, WEIGHTS_SCHEMA).write.mode("errorifexists").parquet(f"{root}/weights")
    return finish_stage(spark, "fit_head", root, "weights")


def extract_features(spark: SparkSession, data_dir: str, model_name: str = "pooled",
                     load_model: Callable[[], Callable[[np.ndarray], np.ndarray]] = M.load_pooled_backbone) -> DataFrame:
    """Features of every decoded photo, squared to 608 first, from the caller's backbone (default: pooled statistics)."""
    return M.extract_features(I.image_table(Tables(spark, data_dir).photo_pixels), model_name, load_model, I.TARGET_SIZE)


def score_photos(spark: SparkSession, data_dir: str, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]] = M.load_color_detector,
                 out_dir: str | None = None) -> DataFrame:
    """Raw outputs of the caller's detector for every photo, ready for decoding (default: a stand-in that sees mean colors).

    Photos that can't be scored, for their channels or their length, are written as ``not_scored`` into a new run
    folder under ``out_dir`` (default ``<work dir>/score_photos``).
    """
    photos = Tables(spark, data_dir).photo_pixels
    root = output_path(spark, "score_photos", out_dir)
    photos.where(~M.can_be_scored()).drop("data").write.mode("errorifexists").parquet(f"{root}/not_scored")
    finish_run(spark, root)
    return M.score_photos(photos, load_model).select("image_path", normalize_key("image_path").alias("image_name"), "output")


APPLY_HEAD_SQL = f"""
WITH {LATEST_CTE},
f AS (SELECT image_name, "values" AS v FROM latest WHERE model_name = 'resnet' AND valid AND len("values") = 144),
c AS (SELECT image_name, v, unnest(range(0, 9)) AS cell FROM f),
a AS (SELECT image_name, v, cell, unnest(range(0, 5)) AS anchor FROM c),
l AS (
  SELECT image_name, cell, anchor,
         list_transform(range(0, 55), lambda k: list_sum(list_transform(range(0, 16), lambda i:
             CAST(v[cell * 16 + i + 1] AS DOUBLE) * ((((i * 7 + (anchor * 55 + k) * 3) % 11) - 5) / 10e0)))) AS z
  FROM a)
SELECT image_name, CAST(cell // 3 AS INTEGER) AS cell_y, CAST(cell % 3 AS INTEGER) AS cell_x,
       CAST(anchor AS INTEGER) AS anchor_idx, z[1] AS t_x, z[2] AS t_y, z[3] AS t_w, z[4] AS t_h, z[5] AS t_conf,
       z[6:55] AS class_logits
FROM l
"""
