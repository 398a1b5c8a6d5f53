"""Models over image and feature tables: backbone features, the 1 x 1 head, and fitting the head.

* ``extract_features`` runs a caller-supplied backbone over squared images.
* ``apply_head`` maps each cell's feature channels to anchors x (5 + C) logits.
* ``fit_head`` trains the head alone on cached features by full-batch Adam on
  the detection loss: each iteration one Spark job computes per-partition loss
  and gradient sums (NumPy inside Arrow batches) and adds them with Spark's
  ``Summarizer``; only the weights and the summed gradient reach the driver.

Weights are small (channels x anchors x (5 + C) numbers) and travel with the
tasks; features and targets stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.functions import head as H
from detectframe.functions import pixels as PX
from detectframe.operators.images import pieces

FEATURE_GRID = 3
FEATURE_CHANNELS = 16
HEAD_ROWS = 256         # images whose logits a task holds at once: about 20 KB each, several times over

HEAD_SCHEMA = T.StructType([
    T.StructField("image_name", T.StringType()), T.StructField("cell_y", T.IntegerType()),
    T.StructField("cell_x", T.IntegerType()), T.StructField("anchor_idx", T.IntegerType()),
    T.StructField("t_x", T.DoubleType()), T.StructField("t_y", T.DoubleType()),
    T.StructField("t_w", T.DoubleType()), T.StructField("t_h", T.DoubleType()),
    T.StructField("t_conf", T.DoubleType()), T.StructField("class_logits", T.ArrayType(T.DoubleType()))])

FEATURE_SCHEMA = T.StructType([
    T.StructField("image_name", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))])


def usable_features(latest: DataFrame, model_name: str, grid: int = FEATURE_GRID,
                    channels: int = FEATURE_CHANNELS) -> DataFrame:
    """Current valid arrays of one model with ``grid*grid*channels`` values and no NaN."""
    n = grid * grid * channels
    return (latest.where((F.col("model_name") == model_name) & F.col("valid") & (F.size("values") == n))
            .select("image_name", "values"))


def apply_head(features: DataFrame, W: np.ndarray, b: np.ndarray, n_anchors: int, n_classes: int,
               grid: int = FEATURE_GRID) -> DataFrame:
    """Per image, cell and anchor: the five box logits and the class logits of ``f W + b``."""
    depth = 5 + n_classes
    channels = W.shape[0]
    arrow = pa.schema([pa.field("image_name", pa.string()), pa.field("cell_y", pa.int32()),
                       pa.field("cell_x", pa.int32()), pa.field("anchor_idx", pa.int32())]
                      + [pa.field(c, pa.float64()) for c in ("t_x", "t_y", "t_w", "t_h", "t_conf")]
                      + [pa.field("class_logits", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, HEAD_ROWS):
            names = batch.column("image_name").to_pylist()
            if not names:
                continue
            f = np.asarray(batch.column("values").to_pylist(), dtype=np.float64).reshape(len(names), grid * grid, channels)
            z = (f @ W + b).reshape(len(names), grid * grid, n_anchors, depth)
            n_rows = len(names) * grid * grid * n_anchors
            flat = z.reshape(n_rows, depth)
            cell = np.tile(np.repeat(np.arange(grid * grid), n_anchors), len(names))
            cols = {
                "image_name": np.repeat(np.asarray(names, dtype=object), grid * grid * n_anchors),
                "cell_y": (cell // grid).astype(np.int32), "cell_x": (cell % grid).astype(np.int32),
                "anchor_idx": np.tile(np.arange(n_anchors, dtype=np.int32), len(names) * grid * grid),
            }
            for k, c in enumerate(("t_x", "t_y", "t_w", "t_h", "t_conf")):
                cols[c] = flat[:, k]
            offsets = pa.array(np.arange(0, (n_rows + 1) * n_classes, n_classes, dtype=np.int32))
            cols["class_logits"] = pa.ListArray.from_arrays(offsets, pa.array(flat[:, 5:].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(cols[n]) if n != "class_logits" else cols[n]
                                              for n in arrow.names], schema=arrow)
    return features.select("image_name", "values").mapInArrow(run, HEAD_SCHEMA)


def pooled_backbone(images: np.ndarray, grid: int = FEATURE_GRID) -> np.ndarray:
    """A parameter-free stand-in backbone: per grid cell, channel means and spreads and a 10-bin gray histogram.

    ``images``: (n, h, w, 3) uint8.  Returns (n, grid, grid, 16) float32.
    """
    n, h, w, _ = images.shape
    out = np.zeros((n, grid, grid, 16), np.float32)
    ys = np.linspace(0, h, grid + 1).astype(int)
    xs = np.linspace(0, w, grid + 1).astype(int)
    for i in range(grid):
        for j in range(grid):
            cell = images[:, ys[i]:ys[i + 1], xs[j]:xs[j + 1]].astype(np.float32) / 255.0
            flat = cell.reshape(n, -1, 3)
            out[:, i, j, 0:3] = flat.mean(axis=1)
            out[:, i, j, 3:6] = flat.std(axis=1)
            gray = flat.mean(axis=2)
            for k in range(n):
                hist, _ = np.histogram(gray[k], bins=10, range=(0.0, 1.0))
                out[k, i, j, 6:16] = hist / max(gray.shape[1], 1)
    return out


def load_pooled_backbone() -> Callable[[np.ndarray], np.ndarray]:
    return pooled_backbone


def rgb_images(batch: pa.RecordBatch, target: int | None = None) -> tuple[list[int], list[np.ndarray]]:
    """Rows of a batch whose image decodes, and those images in three channels, squared to ``target`` if given."""
    rows, images = [], []
    shapes = zip(*(batch.column(c).to_pylist() for c in ("data", "height", "width", "n_channels")))
    for row, (data, height, width, channels) in enumerate(shapes):
        image = PX.as_image(data, height, width, channels)
        if image is not None and channels in (1, 3):
            image = image if target is None else PX.standardize(image, target)
            rows.append(row)
            images.append(np.repeat(image, 3, axis=2) if channels == 1 else image)
    return rows, images


def run_model(model: Callable[[np.ndarray], np.ndarray], images: list[np.ndarray]) -> list[np.ndarray]:
    """The model's result for each image; images of one size go in together."""
    if len({image.shape for image in images}) == 1:
        return list(np.asarray(model(np.stack(images)), np.float32))
    return [np.asarray(model(image[None]), np.float32)[0] for image in images]


def extract_features(images: DataFrame, model_name: str,
                     load_model: Callable[[], Callable[[np.ndarray], np.ndarray]] = load_pooled_backbone,
                     target: int | None = None) -> DataFrame:
    """Feature arrays per image from the caller's backbone, each squared to ``target`` first if that is given.

    ``load_model`` runs once in each task and returns the backbone: (n, height, width, 3) bytes to n
    arrays.  One-channel images are repeated to three channels; those that do not decode give no row.
    """
    arrow = pa.schema([pa.field("image_name", pa.string()), pa.field("model_name", pa.string()),
                       pa.field("shape", pa.list_(pa.int32())), pa.field("values", pa.list_(pa.float32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in pieces(batches):
            rows, decoded = rgb_images(batch, target)
            features = run_model(model, decoded)
            yield pa.RecordBatch.from_arrays(
                [batch.column("image_name").take(pa.array(rows, pa.int64())), pa.array([model_name] * len(rows), pa.string()),
                 pa.array([f.shape for f in features], pa.list_(pa.int32())), pa.array([f.ravel() for f in features], pa.list_(pa.float32()))], schema=arrow)
    out = images.select("image_name", "height", "width", "n_channels", "data").mapInArrow(run, FEATURE_SCHEMA)
    return out.withColumn("computed_at", F.current_timestamp())


def load_color_detector(grid: int = 19, n_outputs: int = 275) -> Callable[[np.ndarray], np.ndarray]:
    """A stand-in detector without training: each cell's mean red, green and blue times fixed weights."""
    channel, output = np.arange(3)[:, None], np.arange(n_outputs)
    weights = ((channel * 7 + output * 3) % 11 - 5) / 10

    def detect(photos: np.ndarray) -> np.ndarray:
        cell = photos.shape[1] // grid
        means = photos.reshape(len(photos), grid, cell, grid, cell, 3).mean(axis=(2, 4)) / 255
        return (means @ weights).reshape(len(photos), -1)
    return detect


def can_be_scored() -> Column:
    """Whether a photo row has one or three channels and as many bytes as its shape says."""
    size = F.col("height").cast("long") * F.col("width") * F.col("n_channels")
    return F.coalesce(F.col("n_channels").isin(1, 3) & (F.col("height") > 0) & (F.col("width") > 0) & (F.length("data") == size), F.lit(False))


def score_photos(photos: DataFrame, load_model: Callable[[], Callable[[np.ndarray], np.ndarray]], target: int = 608) -> DataFrame:
    """``image_path, output``: the flat output of the caller's detector for each photo, squared to ``target`` first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in pieces(batches):
            rows, squared = rgb_images(batch, target)
            outputs = [o.ravel() for o in run_model(model, squared)]
            yield pa.RecordBatch.from_arrays([batch.column("image_path").take(pa.array(rows, pa.int64())), pa.array(outputs, pa.list_(pa.float32()))],
                                             names=["image_path", "output"])
    columns = photos.select("image_path", "height", "width", "n_channels", "data")
    return columns.where(can_be_scored()).mapInArrow(run, "image_path string, output array<float>")


def training_table(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Per image: feature values and its target cells (only images with both)."""
    cells = F.collect_list(F.struct("cell_y", "cell_x", "center_x", "center_y", "sqrt_w", "sqrt_h",
                                    "category_label"))
    per_image = targets.groupBy("image_name").agg(cells.alias("cells"))
    return features.join(per_image, "image_name")


def _batch_arrays(batch: pa.RecordBatch, grid: int, channels: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Features of a batch's images, and for each image its target cells as rows of numbers."""
    feats = batch.column("values").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    cells = batch.column("cells")
    rows = np.column_stack([x.to_numpy(zero_copy_only=False).astype(np.float64) for x in cells.flatten().flatten()])
    ends = np.cumsum(cells.value_lengths().to_numpy(zero_copy_only=False))
    return feats.reshape(batch.num_rows, grid * grid, channels), np.split(rows, ends[:-1])


def loss_and_gradient(table: DataFrame, W: np.ndarray, b: np.ndarray, anchors: np.ndarray, n_classes: int,
                      grid: int = FEATURE_GRID, want_grad: bool = True) -> tuple[float, int, np.ndarray | None]:
    """Total detection loss over ``table`` and the summed gradient (flattened W then b)."""
    channels = W.shape[0]
    size = W.size + b.size
    schema = T.StructType([T.StructField("loss", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("grad", T.ArrayType(T.DoubleType()))])
    arrow = pa.schema([pa.field("loss", pa.float64()), pa.field("n", pa.int64()),
                       pa.field("grad", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, grad = 0.0, 0, np.zeros(size)
        for batch in pieces(batches, HEAD_ROWS):
            feats, cells = _batch_arrays(batch, grid, channels)
            loss, dW, db = H.loss_and_grad(feats, cells, W, b, anchors, grid, n_classes, want_grad)
            total += loss
            n += batch.num_rows
            if want_grad:
                grad += np.concatenate([dW.ravel(), db])
        yield pa.RecordBatch.from_pydict({"loss": [total], "n": [n], "grad": [grad.tolist()]}, schema=arrow)

    parts = table.select("values", "cells").mapInArrow(run, schema)
    if not want_grad:
        r = parts.agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).first()
        return float(r.loss or 0.0), int(r.n or 0), None
    r = (parts.select("loss", "n", array_to_vector("grad").alias("g"))
         .agg(F.sum("loss").alias("loss"), F.sum("n").alias("n"), Summarizer.sum(F.col("g")).alias("g")).first())
    return float(r.loss or 0.0), int(r.n or 0), (np.asarray(r.g.toArray()) if r.g is not None else np.zeros(size))


def fit_head(train: DataFrame, valid: DataFrame | None, anchors: np.ndarray, n_classes: int,
             iterations: int = 25, learning_rate: float = 0.02, W0: np.ndarray | None = None,
             b0: np.ndarray | None = None, grid: int = FEATURE_GRID, channels: int = FEATURE_CHANNELS):
    """Adam on the total training loss; returns ``(W, b, history)`` with the best weights seen.

    ``history`` holds per iteration the training loss at the weights of that
    step and the validation loss (validation rows are never fitted on).
    """
    n_out = anchors.shape[0] * (5 + n_classes)
    W = np.zeros((channels, n_out)) if W0 is None else W0.astype(np.float64).copy()
    b = np.zeros(n_out) if b0 is None else b0.astype(np.float64).copy()
    m = np.zeros(W.size + b.size)
    v = np.zeros_like(m)
    beta1, beta2, eps = 0.9, 0.999, 1e-8
    history = []
    best = (float("inf"), W.copy(), b.copy())
    for it in range(iterations + 1):
        loss, _, g = loss_and_gradient(train, W, b, anchors, n_classes, grid)
        vloss = loss_and_gradient(valid, W, b, anchors, n_classes, grid, want_grad=False)[0] if valid is not None else None
        history.append((it, loss, vloss))
        if loss < best[0]:
            best = (loss, W.copy(), b.copy())
        if it == iterations:
            break
        m = beta1 * m + (1 - beta1) * g
        v = beta2 * v + (1 - beta2) * g * g
        step = learning_rate * (m / (1 - beta1 ** (it + 1))) / (np.sqrt(v / (1 - beta2 ** (it + 1))) + eps)
        W = W - step[:W.size].reshape(W.shape)
        b = b - step[W.size:]
    return best[1], best[2], history
