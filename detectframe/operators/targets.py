"""Grid training targets from prepared center boxes.

An object belongs to the grid cell holding its center; centers stay fractions
of the image (not of the cell).  A cell holds one object, the last one listed
(highest ``object_idx``).  Targets are kept sparse, one row per occupied cell;
``densify_targets`` builds the dense ``[G, G, A, 5 + C]`` tensor only when an
export needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.functions.geometry import grid_cell
from detectframe.operators.images import pieces

N_CLASSES = 50
N_ANCHORS = 5
TENSOR_ROWS = 32        # dense tensors that a task builds before it hands them on


def grid_of(input_size: Column | int) -> Column:
    """Grid cells per side for an input size: ``floor(input_size / 32)``."""
    size = F.lit(int(input_size)) if isinstance(input_size, int) else input_size
    return F.floor(size / 32).cast("int")


def assign_grid_cells(prepared: DataFrame, grid_h: int | Column = 9, grid_w: int | Column = 9) -> DataFrame:
    """Cell of each object with non-negative center; the upper edge clamps to the last cell."""
    gh = F.lit(grid_h) if isinstance(grid_h, int) else grid_h
    gw = F.lit(grid_w) if isinstance(grid_w, int) else grid_w
    return (prepared.where((F.col("center_x") >= 0) & (F.col("center_y") >= 0))
            .withColumn("cell_y", grid_cell(F.col("center_y"), gh))
            .withColumn("cell_x", grid_cell(F.col("center_x"), gw)))


def resolve_cell_collisions(cells: DataFrame, keys: Sequence[str] = ("image_name",)) -> DataFrame:
    """One row per occupied cell: the kept object (highest ``object_idx``) and the cell's object count.

    An aggregation (partial, map-side) rather than a window, so a cell or image
    with very many objects never lands whole in one task.
    """
    return (cells.groupBy(*keys, "cell_y", "cell_x")
            .agg(F.max("object_idx").alias("object_idx"), F.count(F.lit(1)).cast("int").alias("n_objects")))


def targetable(prepared: DataFrame) -> DataFrame:
    """Objects that can be encoded: no negative center and no negative size."""
    return prepared.where((F.col("center_x") >= 0) & (F.col("center_y") >= 0)
                          & (F.col("width_x") >= 0) & (F.col("width_y") >= 0))


def cell_targets(prepared: DataFrame, grid: int | Column, keys: Sequence[str] = ("image_name",)) -> DataFrame:
    """Per occupied cell, the winning object's truth: center, root sizes and label.

    Objects with a negative center or size are dropped first; the highest
    ``object_idx`` of a cell wins; ``n_objects`` counts all of the cell.  ``keys`` may add columns that partition the
    targets (for example a grid size when several grids are built at once).
    """
    keys = list(keys)
    values = ["object_idx", "center_x", "center_y", "width_x", "width_y", "category_label"]
    # One aggregation: boxes that are partitioned by image already aren't moved again.
    winners = (assign_grid_cells(targetable(prepared), grid, grid).groupBy(*keys, "cell_y", "cell_x")
               .agg(F.max(F.struct(*values)).alias("w"), F.count(F.lit(1)).alias("n_objects")))
    return winners.select(*keys, "cell_y", "cell_x", "w.object_idx", "w.center_x", "w.center_y",
                          F.sqrt("w.width_x").alias("sqrt_w"), F.sqrt("w.width_y").alias("sqrt_h"),
                          "w.category_label", "n_objects")


def negative_objects(prepared: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: objects with a negative center or size, which become no target on any grid."""
    return prepared.groupBy(*keys).agg(F.count_if(F.expr("center_x < 0 OR center_y < 0 OR width_x < 0 OR width_y < 0")).alias("n_negative"))


def target_report(prepared: DataFrame, grid: int | Column) -> DataFrame:
    """Objects that do not become targets: ``dropped_negative`` (a negative center or size)
    and ``lost_to_collision`` (another object of the same cell wins), as ``reason, n_objects``."""
    negative = ((F.col("center_x") < 0) | (F.col("center_y") < 0)
                | (F.col("width_x") < 0) | (F.col("width_y") < 0))
    cells = assign_grid_cells(targetable(prepared), grid, grid)
    lost = resolve_cell_collisions(cells).agg(F.sum(F.col("n_objects") - 1).alias("n"))
    dropped = prepared.agg(F.count(F.when(negative, 1)).alias("n"))
    return (dropped.select(F.lit("dropped_negative").alias("reason"), F.col("n").cast("long").alias("n_objects"))
            .unionByName(lost.select(F.lit("lost_to_collision").alias("reason"),
                                     F.coalesce("n", F.lit(0)).cast("long").alias("n_objects"))))


def encode_targets(targets: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Target vector per occupied cell: center, root sizes, confidence 1, one-hot class."""
    one_hot = F.transform(F.sequence(F.lit(1), F.lit(n_classes)),
                          lambda i: F.when(i == F.col("category_label"), F.lit(1.0)).otherwise(F.lit(0.0)))
    head = F.array(F.col("center_x"), F.col("center_y"), F.col("sqrt_w"), F.col("sqrt_h"), F.lit(1.0))
    return targets.select("image_name", "cell_y", "cell_x", "category_label",
                          F.concat(head, one_hot).alias("vector"))


def sparse_targets(encoded: DataFrame, grid_w: int = 9, n_anchors: int = N_ANCHORS,
                   n_classes: int = N_CLASSES) -> DataFrame:
    """Non-zero entries of the dense target tensor as (image, flat index, value).

    The cell's vector repeats for every anchor; ``flat_index =
    ((cell_y*Gw + cell_x)*A + anchor)*(5 + C) + channel``.
    """
    depth = 5 + n_classes
    e = (encoded.select("image_name", "cell_y", "cell_x",
                        F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1))).alias("anchor"), "vector")
         .select("image_name", "cell_y", "cell_x", "anchor", F.posexplode("vector").alias("channel", "value"))
         .where(F.col("value") != 0))
    flat = ((F.col("cell_y") * grid_w + F.col("cell_x")) * n_anchors + F.col("anchor")) * depth + F.col("channel")
    return e.select("image_name", flat.cast("int").alias("flat_index"), "value")


def densify_targets(encoded: DataFrame, grid_h: int = 9, grid_w: int = 9, n_anchors: int = N_ANCHORS,
                    n_classes: int = N_CLASSES, keep_tensor: bool = True) -> DataFrame:
    """One dense, zero-filled FLOAT tensor per image, the cell's vector copied to every anchor.

    The occupied cells of an image (at most ``grid_h * grid_w``, a fixed bound)
    are grouped into one row; the tensor is then filled with NumPy inside Arrow
    batches.  Adds ``n_values``, ``n_nonzero`` and ``checksum = sum((index + 1)
    * value)`` (in double, over the FLOAT values).  With ``keep_tensor`` false
    the tensor is built and summarized inside the task but not returned.
    """
    depth = 5 + n_classes
    size = grid_h * grid_w * n_anchors * depth
    cells = (encoded.select("image_name", F.struct((F.col("cell_y") * grid_w + F.col("cell_x")).cast("int").alias("k"),
                                                   F.col("vector").alias("v")).alias("e"))
             .groupBy("image_name").agg(F.collect_list("e").alias("cells")))
    fields = [T.StructField("image_name", T.StringType()), T.StructField("tensor", T.ArrayType(T.FloatType())),
              T.StructField("n_values", T.IntegerType()), T.StructField("n_nonzero", T.IntegerType()),
              T.StructField("checksum", T.DoubleType())]
    if not keep_tensor:
        fields = [f for f in fields if f.name != "tensor"]
    schema = T.StructType(fields)
    kinds = {"image_name": pa.string(), "tensor": pa.list_(pa.float32()), "n_values": pa.int32(),
             "n_nonzero": pa.int32(), "checksum": pa.float64()}
    arrow = pa.schema([pa.field(f.name, kinds[f.name]) for f in fields])
    weights = np.arange(1, size + 1, dtype=np.float64)

    def run(batches):
        for b in pieces(batches, TENSOR_ROWS):
            names = b.column("image_name").to_pylist()
            dense = np.zeros((len(names), grid_h * grid_w, n_anchors, depth), np.float32)
            for i, entries in enumerate(b.column("cells").to_pylist()):
                for e in entries:
                    dense[i, e["k"], :, :] = np.asarray(e["v"], np.float32)
            flat = dense.reshape(len(names), size)
            cols = {"image_name": pa.array(names, pa.string()),
                    "n_values": pa.array([size] * len(names), pa.int32()),
                    "n_nonzero": pa.array(np.count_nonzero(flat, axis=1).astype(np.int32)),
                    "checksum": pa.array(flat.astype(np.float64) @ weights)}
            if keep_tensor:
                offsets = pa.array(np.arange(0, (len(names) + 1) * size, size, dtype=np.int32))
                cols["tensor"] = pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([cols[n] for n in arrow.names], schema=arrow)
    return cells.mapInArrow(run, schema)


def explode_objects(flat: DataFrame, list_col: str = "objects") -> DataFrame:
    """Flat per-image lists of (label, cx, cy, w, h) * n to one row per object.

    An empty list gives no row; a length that is not a multiple of 5 fails the job.
    """
    n = F.size(list_col)
    checked = flat.withColumn(
        "_n", F.when(F.pmod(n, F.lit(5)) == 0, n)
        .otherwise(F.raise_error(F.concat(F.lit("object list length not a multiple of 5 for "),
                                          F.col("image_name")))))
    objs = checked.where(F.col("_n") > 0).select(
        "image_name", list_col,
        F.explode(F.sequence(F.lit(0), (F.col("_n") / 5 - 1).cast("int"))).alias("object_idx"))

    def at(k: int) -> Column:
        return F.element_at(F.col(list_col), F.col("object_idx") * 5 + (k + 1))

    return objs.select("image_name", F.col("object_idx").cast("int"), at(0).cast("int").alias("category_label"),
                       at(1).alias("center_x"), at(2).alias("center_y"), at(3).alias("width_x"),
                       at(4).alias("width_y"))


def collision_report(prepared: DataFrame, grids: Sequence[int] = (9, 10, 12)) -> DataFrame:
    """Per grid size and category: objects, objects with a negative center, objects lost to collisions."""
    g = prepared.withColumn("grid", F.explode(F.array(*[F.lit(x) for x in grids])))
    negative = (F.col("center_x") < 0) | (F.col("center_y") < 0)
    cells = assign_grid_cells(g, F.col("grid"), F.col("grid"))
    kept = resolve_cell_collisions(cells, ["grid", "image_name"]).drop("n_objects")
    lost = (cells.join(kept, ["grid", "image_name", "cell_y", "cell_x", "object_idx"], "left_anti")
            .groupBy("grid", "category_label").agg(F.count(F.lit(1)).alias("n_lost")))
    totals = g.groupBy("grid", "category_label").agg(
        F.count(F.lit(1)).alias("n_objects"), F.count(F.when(negative, 1)).alias("n_negative"))
    return (totals.join(lost, ["grid", "category_label"], "left")
            .select(F.col("grid").cast("int"), "category_label", "n_objects", "n_negative",
                    F.coalesce(F.col("n_lost"), F.lit(0)).cast("long").alias("n_lost")))
