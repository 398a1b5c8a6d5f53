"""Near-equal photos: copies that were resized, saved again or made a little brighter.

Every photo is squared and reduced to the mean brightness of 16 x 16 areas.  Two photos are near-equal if these
means differ by at most ``MAX_DIFFERENCE`` on average.

Near-equal photos are found without comparing all pairs, and none is missed: if each area counts as plus or minus
by a fixed pattern, the averages of two photos under that pattern never differ by more than their means do.  Six
coarse patterns (brightness, upper against lower half, and so on) therefore place each photo in a cell of a
six-dimensional grid, and near-equal photos can only lie in cells that are ``MAX_DIFFERENCE`` apart or less.  A cell
that holds many photos is dealt over tasks in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.functions import pixels as PX
from detectframe.functions.keys import normalize_key
from detectframe.operators.groups import linked_groups
from detectframe.operators.images import TARGET_SIZE, pieces, pixel_fault
from detectframe.operators.sizing import MAX_BROADCAST_IMAGE_ROWS, broadcast_if_small
from detectframe.session import work_dir

AREAS = 16                  # areas a side
MAX_DIFFERENCE = 5.0        # mean absolute difference of near-equal photos, in brightness levels of 0 to 255
UNIT = 256                  # stored means are whole numbers of 1/256 level
CELL = 20.0                 # width of a grid cell, in levels
BLOCK_PHOTOS = 2_000        # photos of one cell that a task compares with as many others

HALF, QUARTER = (np.where(np.arange(AREAS) // n % 2, -1, 1) for n in (AREAS // 2, AREAS // 4))
ONE = np.ones(AREAS, int)
PATTERNS = np.stack([np.outer(rows, columns).ravel() for rows, columns in (
    (ONE, ONE), (HALF, ONE), (ONE, HALF), (HALF, HALF), (QUARTER, ONE), (ONE, QUARTER))])


def area_means(photo: np.ndarray) -> np.ndarray:
    """Mean brightness of each area of the squared photo, in 1/256 levels."""
    side = TARGET_SIZE // AREAS
    squared = PX.standardize(photo, TARGET_SIZE).astype(np.float32)
    return np.rint(squared.reshape(AREAS, side, AREAS, side, -1).mean((1, 3, 4), dtype=np.float64).ravel() * UNIT).astype(np.uint16)


def cells(means: np.ndarray) -> tuple[int, list[int]]:
    """The photo's own grid cell, and every cell in which a near-equal photo may lie."""
    at = PATTERNS @ (means / UNIT) / means.size
    number = lambda places: sum((int(p) + 16) << 5 * i for i, p in enumerate(places))
    reach = MAX_DIFFERENCE + 2 / UNIT
    return number(np.floor(at / CELL)), [number(p) for p in product(*({*np.floor((x + np.array([-reach, reach])) / CELL)} for x in at))]


def photo_means(photos: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, the area means as bytes, the photo's own cell, and the cells to search, for photos that can be squared."""
    usable = photos.where(pixel_fault().isNull()).select(*keys, "height", "width", "n_channels", "data")
    schema = T.StructType([usable.schema[k] for k in keys]).add("means", "binary").add("home", "long").add("near", T.ArrayType(T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            means = [area_means(PX.as_image(*row)) for row in zip(*(batch.column(c).to_pylist() for c in ("data", "height", "width", "n_channels")))]
            placed = [cells(m) for m in means]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), pa.array([m.tobytes() for m in means], pa.binary()), pa.array([p[0] for p in placed], pa.int64()),
                 pa.array([p[1] for p in placed], pa.list_(pa.int64()))], names=schema.fieldNames())

    return usable.mapInArrow(run, schema)


def near_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of ``left`` are near-equal to which of ``right``.  Means of 4 x 4 areas rule out most pairs first."""
    limit = MAX_DIFFERENCE * UNIT
    coarse = [x.reshape(-1, 4, AREAS // 4, 4, AREAS // 4).mean((2, 4)).reshape(-1, 16) for x in (left, right)]
    near = np.zeros((len(left), len(right)), bool)
    for i, row in enumerate(coarse[0]):
        maybe = np.flatnonzero(np.abs(coarse[1] - row).mean(1) <= limit + 1e-6)
        near[i, maybe] = np.abs(right[maybe].astype(np.int32) - left[i].astype(np.int32)).mean(1) <= limit
    return near


def joined(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column the first row that it is linked with, also through others (columns without any: the number of rows)."""
    rows = np.arange(len(near))
    while True:
        columns = np.where(near, rows[:, None], len(near)).min(0, initial=len(near))
        lower = np.minimum(rows, np.where(near, columns, len(near)).min(1, initial=len(near)))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _links(table: pa.Table) -> pa.Table:
    """Links that connect the near-equal photos of one block with those of another: one for each photo, not for each pair."""
    nodes = np.array(table.column("node").to_pylist(), object)
    means = np.frombuffer(b"".join(table.column("means").to_pylist()), np.uint16).reshape(-1, AREAS * AREAS)
    own = np.array(table.column("own").to_pylist(), bool)
    rows, columns = joined(near_equal(means[own], means[~own]))
    first = np.concatenate([rows, columns])
    linked = first < own.sum()
    a, b = np.concatenate([nodes[own], nodes[~own]])[linked], nodes[own][first[linked]]
    return pa.table({"a": pa.array(a[a != b], pa.string()), "b": pa.array(b[a != b], pa.string())})


def near_links(prints: DataFrame, block: int = BLOCK_PHOTOS) -> DataFrame:
    """Links ``(a, b)`` that connect all near-equal rows of ``prints`` (node, means, home, near), node unique."""
    own = prints.select("node", "means", F.col("home").alias("cell"), F.lit(True).alias("own"))
    others = prints.select("node", "means", F.explode("near").alias("cell"), F.lit(False).alias("own"))
    # Only cells with more photos than a block need a number of blocks; the rest have one.
    crowded = (prints.select(F.explode("near").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
               .where("blocks > 1").checkpoint())
    dealt = own.unionByName(others).join(broadcast_if_small(crowded, MAX_BROADCAST_IMAGE_ROWS), "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = dealt.withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (pairs.select("node", "means", "own", "cell", F.when(F.col("own"), F.col("mine")).otherwise(F.col("theirs")).alias("own_block"),
                         F.when(F.col("own"), F.col("theirs")).otherwise(F.col("mine")).alias("other_block"))
            .groupBy("cell", "own_block", "other_block").applyInArrow(_links, "a string, b string"))


def near_equal_groups(photos: DataFrame, keys: Sequence[str] = ("image_path",), block: int = BLOCK_PHOTOS) -> DataFrame:
    """``keys`` and ``root`` of every photo with usable pixels; near-equal photos have the same root, also if only through others.

    Photos with equal means are compared once, however many there are.
    """
    work_dir(photos.sparkSession)
    prints = photo_means(photos, keys).withColumn("node", F.md5("means")).checkpoint()      # pixels are read once
    distinct = prints.groupBy("node").agg(*(F.first(c).alias(c) for c in ("means", "home", "near")))
    roots = linked_groups(near_links(distinct, block))
    return prints.select(*keys, "node").join(roots, "node", "left").select(*keys, F.coalesce("root", "node").alias("root"))


def copy_safe_split(photos: DataFrame, split: DataFrame, keys: Sequence[str] = ("image_path",), block: int = BLOCK_PHOTOS) -> DataFrame:
    """``keys``, ``group_id`` and ``split`` of every photo with usable pixels, near-equal photos always in one split.

    ``group_id`` is the lowest ``image_path`` of the group.  The whole group goes where ``split`` (image_name, split) puts its
    lowest path that has a split; without one its split is NULL.
    """
    members = near_equal_groups(photos, keys, block).checkpoint()
    placed = members.withColumn("image_name", normalize_key("image_path")).join(split.select("image_name", F.col("split").alias("own_split")), "image_name", "left")
    first = F.min(F.when(F.col("own_split").isNotNull(), F.struct("image_path", "own_split")))
    groups = placed.groupBy("root").agg(F.min("image_path").alias("group_id"), first["own_split"].alias("split"))
    return members.join(groups, "root").select(*keys, "group_id", "split")
