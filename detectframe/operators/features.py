"""Cached backbone features: the current array per image and model, and file-stage paths.

Feature rows are recomputed from time to time and may arrive twice.  The
current row of an (image, model) key is the latest ``computed_at``; among rows
computed at the same instant the smallest ``values`` array wins (element by
element, NaN above every number, a prefix below its extensions).  It is picked
with one aggregation whose map side already keeps a single row per key, so the
wide arrays move at most once and a key with many copies never gathers in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.functions.keys import normalize_key, stage_path


def shape_size(shape: Column) -> Column:
    """Product of the dimensions (1 for an empty shape), as BIGINT."""
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def latest_features(features: DataFrame) -> DataFrame:
    """One row per (image_name, model_name): the current array, with ``valid`` shape and NaN check."""
    pick = F.min(F.struct((-F.unix_micros("computed_at")).alias("t"), "values", "shape", "computed_at"))
    cur = (features.groupBy("image_name", "model_name").agg(pick.alias("_b"))
           .select("image_name", "model_name", F.col("_b")["shape"].alias("shape"),
                   F.col("_b")["values"].alias("values"), F.col("_b")["computed_at"].alias("computed_at")))
    valid = ((F.size("values").cast("long") == shape_size(F.col("shape")))
             & ~F.coalesce(F.exists("values", lambda v: F.isnan(v)), F.lit(False)))
    return cur.withColumn("valid", valid)


def model_features(latest: DataFrame, model_name: str) -> DataFrame:
    """Valid current arrays of one model: ``image_name, shape, values``."""
    return (latest.where((F.col("model_name") == model_name) & F.col("valid"))
            .select("image_name", "shape", "values"))


def attach_payload(prepared: DataFrame, latest: DataFrame, model_name: str) -> DataFrame:
    """Prepared rows with the length of their image's current array of one model (NULL if none).

    Only the array length crosses the join, never the array itself.
    """
    sizes = (latest.where(F.col("model_name") == model_name)
             .select("image_name", F.size("values").cast("int").alias("n_values")))
    return (prepared.join(sizes, "image_name", "left")
            .select("image_name", "object_idx", "category_label", "n_values",
                    F.col("n_values").isNotNull().alias("has_payload")))


def resolve_stage_paths(photos: DataFrame, features: DataFrame, root: str = "/data/") -> DataFrame:
    """Per photo and stage, its file path: raw image, processed image, and one per model with features."""
    keys = photos.select(normalize_key("image_path").alias("image_name"))
    base = keys.select("image_name", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), stage_path(root, "img", F.col("image_name"), ".jpg").alias("path")),
        F.struct(F.lit("proc").alias("stage"),
                 stage_path(root, "proc_img", F.col("image_name"), ".jpg").alias("path")))).alias("s"))
    models = features.select("image_name", "model_name").distinct()
    per_model = keys.join(models, "image_name").select(
        "image_name", F.concat(F.col("model_name"), F.lit("_bottleneck")).alias("stage"),
        F.concat(F.lit(root), F.col("model_name"), F.lit("_bottleneck"), F.col("image_name"), F.lit(".npy"))
        .alias("path"))
    return base.select("image_name", "s.stage", "s.path").unionByName(per_model)
