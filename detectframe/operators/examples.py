"""Training examples as the trainer consumes them: batches per split and epoch, multi-scale rounds.

Images of a split are ordered by name and cut into consecutive batches.  The
position of an image within its split is computed with ``sorted_position``
over sampled name ranges, so a split is never numbered in a single task, even
when most names share a long prefix.  Targets travel per image as an array of its
occupied cells (at most grid x grid), and pixels are attached by key only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.functions import pixels as PX
from detectframe.operators import images as I
from detectframe.operators.ordering import sorted_position

CELL_COLUMNS = ["cell_y", "cell_x", "center_x", "center_y", "sqrt_w", "sqrt_h", "category_label"]

# Multi-scale schedule: the first round's input size and epochs, later rounds' epochs,
# and the sizes later rounds draw from.
FIRST_ROUND_SIZE = 288
FIRST_ROUND_EPOCHS = 500
ROUND_EPOCHS = 100
N_ROUNDS = 10
ROUND_SIZES = [320, 384, 448, 512, 576]


def image_cells(targets: DataFrame) -> DataFrame:
    """One row per image and split: ``n_cells`` and its target cells sorted by (cell_y, cell_x)."""
    cells = F.array_sort(F.collect_list(F.struct(*CELL_COLUMNS)))
    return (targets.groupBy("split", "image_name").agg(cells.alias("cells"))
            .withColumn("n_cells", F.size("cells").cast("int")))


def training_examples(targets: DataFrame, batch_size: int, epochs: int = 2,
                      splits: tuple[str, ...] = ("train", "valid")) -> DataFrame:
    """Per epoch, split and image: its batch and its target cells.  Batches repeat every epoch."""
    imgs = image_cells(targets.where(F.col("split").isin(list(splits))))
    pos = sorted_position(imgs, ["split"], ["image_name"], "_p")
    return pos.select(F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"), "split",
                      F.floor(F.col("_p") / batch_size).cast("int").alias("batch_idx"),
                      "image_name", "n_cells", "cells")


def rescale_images(images: DataFrame, size: int, squared: int | None = None) -> DataFrame:
    """Square images rescaled to ``size x size`` (bilinear), for a run's input size.

    Photos as stored are squared to ``squared`` first, if that is given.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in I.pieces(batches):
            cols = b.to_pydict()
            data = []
            for h, w, c, d in zip(cols["height"], cols["width"], cols["n_channels"], cols["data"]):
                img = PX.as_image(d, h, w, c)
                if img is not None and squared is not None:
                    img = PX.standardize(img, squared)
                data.append(PX.resize_bilinear(img, size, size).tobytes() if img is not None else None)
            n = len(data)
            yield pa.RecordBatch.from_pydict(
                {"image_name": cols["image_name"], "height": [size] * n, "width": [size] * n,
                 "n_channels": cols["n_channels"], "data": data}, schema=I._arrow(I.IMAGE_SCHEMA))
    return images.select(*I.IMAGE_SCHEMA.fieldNames()).mapInArrow(run, I.IMAGE_SCHEMA)


def multiscale_schedule(runs: DataFrame, seed_col: str = "seed") -> DataFrame:
    """Per run, round 0 at 288 for 500 epochs, then ten rounds of 100 epochs at drawn sizes.

    A later round's size is ``ROUND_SIZES[xxhash64(seed, round) mod 5]``: a
    deterministic draw with replacement from (seed, round), the same across
    reruns and for runs sharing a seed.
    """
    sizes = F.array(*[F.lit(s) for s in ROUND_SIZES])
    r = runs.select("run_id", F.col(seed_col).alias("_seed"),
                    F.explode(F.sequence(F.lit(0), F.lit(N_ROUNDS))).alias("round"))
    draw = F.element_at(sizes, (F.pmod(F.xxhash64(F.col("_seed"), F.col("round")), F.lit(len(ROUND_SIZES))) + 1)
                        .cast("int"))
    size = F.when(F.col("round") == 0, F.lit(FIRST_ROUND_SIZE)).otherwise(draw)
    epochs = F.when(F.col("round") == 0, F.lit(FIRST_ROUND_EPOCHS)).otherwise(F.lit(ROUND_EPOCHS))
    first = F.when(F.col("round") == 0, F.lit(1)).otherwise(
        F.lit(FIRST_ROUND_EPOCHS + 1) + (F.col("round") - 1) * F.lit(ROUND_EPOCHS))
    return r.select("run_id", F.col("round").cast("int"), size.cast("int").alias("input_size"),
                    F.floor(size / 32).cast("int").alias("grid"), epochs.cast("int").alias("epochs"),
                    first.cast("int").alias("first_epoch"))
