"""Image table jobs: decoded photos keyed by image name, resized, squared, normalized, stored.

An image row is ``image_name, height, width, n_channels, data`` with ``data``
row-major uint8 bytes.  Pixel work runs in ``mapInArrow``: Spark partitions the
rows and hands each task Arrow batches, and a NumPy helper transforms one image
at a time.  Image rows are wide (a 608 x 608 RGB image is 1.1 MB), so results are
handed on in pieces of a few images, however many a batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.functions import pixels as PX
from detectframe.functions.keys import normalize_key
from detectframe.operators.sizing import MAX_BROADCAST_IMAGE_ROWS, broadcast_if_small

TARGET_SIZE = 608
PIECE_ROWS = 8          # images that a task transforms before it hands them on
FILE_IMAGES = 32        # images in a stored file
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

IMAGE_SCHEMA = T.StructType([
    T.StructField("image_name", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType())])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("image_name", T.StringType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("n_channels", T.IntegerType()),
    T.StructField("checksum", T.LongType())])
STATS_SCHEMA = T.StructType([
    T.StructField("image_name", T.StringType()), T.StructField("n_values", T.LongType()),
    T.StructField("sum_values", T.DoubleType()), T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType())])


def pieces(batches: Iterator[pa.RecordBatch], rows: int = PIECE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few rows, so that what a task makes of them stays small whatever the batch size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def image_table(pixels: DataFrame) -> DataFrame:
    """Decoded photos keyed by their normalized image name."""
    return pixels.select(normalize_key("image_path").alias("image_name"), "height", "width", "n_channels", "data")


def _map_images(images: DataFrame, fn: Callable, schema: T.StructType, keep_data: bool) -> DataFrame:
    """Apply ``fn(image_array) -> array`` to every image; rows that do not decode keep NULL data."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            cols = b.to_pydict()
            out = {k: [] for k in schema.fieldNames()}
            for name, h, w, c, data in zip(cols["image_name"], cols["height"], cols["width"],
                                           cols["n_channels"], cols["data"]):
                img = PX.as_image(data, h, w, c)
                res = fn(img) if img is not None else None
                out["image_name"].append(name)
                out["height"].append(int(res.shape[0]) if res is not None else h)
                out["width"].append(int(res.shape[1]) if res is not None else w)
                out["n_channels"].append(int(res.shape[2]) if res is not None else c)
                if keep_data:
                    out["data"].append(res.tobytes() if res is not None else None)
                else:
                    out["checksum"].append(PX.checksum(res) if res is not None else None)
            yield pa.RecordBatch.from_pydict(out, schema=_arrow(schema))
    return images.select(*IMAGE_SCHEMA.fieldNames()).mapInArrow(run, schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    kinds = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
             T.BinaryType: pa.binary(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
    return pa.schema([pa.field(f.name, kinds[type(f.dataType)]) for f in schema.fields])


def scale_images(images: DataFrame, target: int = TARGET_SIZE) -> DataFrame:
    return _map_images(images, lambda a: PX.scale_to_height(a, target), IMAGE_SCHEMA, True)


def crop_images(images: DataFrame, target: int) -> DataFrame:
    return _map_images(images, lambda a: PX.crop_width(a, target), IMAGE_SCHEMA, True)


def pad_images(images: DataFrame, target: int) -> DataFrame:
    return _map_images(images, lambda a: PX.pad_width(a, target), IMAGE_SCHEMA, True)


def standardize_images(images: DataFrame, target: int = TARGET_SIZE) -> DataFrame:
    """Scale, crop and pad fused in one pass: every image becomes ``target x target``."""
    return _map_images(images, lambda a: PX.standardize(a, target), IMAGE_SCHEMA, True)


def summarize(images: DataFrame) -> DataFrame:
    """Shape and byte checksum of each image (the pixels themselves are dropped)."""
    return _map_images(images, lambda a: a, SUMMARY_SCHEMA, False)


def check_images(images: DataFrame) -> DataFrame:
    """Shape as stored, ``valid`` (length matches, 1 or 3 channels) and checksum of the stored bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            cols = b.to_pydict()
            valid, sums = [], []
            for h, w, c, data in zip(cols["height"], cols["width"], cols["n_channels"], cols["data"]):
                ok = (data is not None and None not in (h, w, c) and len(data) == h * w * c and c in (1, 3))
                valid.append(bool(ok))
                sums.append(PX.checksum(data) if data is not None else None)
            yield pa.RecordBatch.from_pydict(
                {"image_name": cols["image_name"], "height": cols["height"], "width": cols["width"],
                 "n_channels": cols["n_channels"], "valid": valid, "checksum": sums}, schema=_arrow(schema))
    schema = T.StructType(SUMMARY_SCHEMA.fields[:4] + [T.StructField("valid", T.BooleanType()),
                                                       T.StructField("checksum", T.LongType())])
    return images.select(*IMAGE_SCHEMA.fieldNames()).mapInArrow(run, schema)


def normalize_pixels(images: DataFrame, model_name: str) -> DataFrame:
    """Per three-channel image: count, sum, min and max of the backbone-normalized float values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            cols = b.to_pydict()
            out = {k: [] for k in STATS_SCHEMA.fieldNames()}
            for name, h, w, c, data in zip(cols["image_name"], cols["height"], cols["width"],
                                           cols["n_channels"], cols["data"]):
                img = PX.as_image(data, h, w, c)
                if img is None:
                    continue
                v = PX.normalize(img, model_name)
                out["image_name"].append(name)
                out["n_values"].append(int(v.size))
                out["sum_values"].append(float(v.sum()))
                out["min_value"].append(float(v.min()))
                out["max_value"].append(float(v.max()))
            yield pa.RecordBatch.from_pydict(out, schema=_arrow(STATS_SCHEMA))
    three = images.where(F.col("n_channels") == 3).select(*IMAGE_SCHEMA.fieldNames())
    return three.mapInArrow(run, STATS_SCHEMA)


def pixel_fault() -> Column:
    """Why a row of decoded photos can't be squared: ``invalid`` (bytes and shape disagree, or neither 1 nor 3 channels),
    ``no pixels``, or NULL if it can."""
    size = F.col("height").cast("long") * F.col("width") * F.col("n_channels")
    valid = F.col("n_channels").isin(1, 3) & (F.octet_length("data") == size)
    return (F.when(~F.coalesce(valid, F.lit(False)), "invalid")
            .when((F.col("height") <= 0) | (F.col("width") <= 0), "no pixels"))


def photos_without_key(pixels: DataFrame) -> DataFrame:
    """Photos whose key a photo with a smaller raw path holds: ``image_path, image_name, kept_path``.

    Found from the path column alone, so no pixels are read.
    """
    keys = pixels.select("image_path", normalize_key("image_path").alias("image_name"))
    shared = keys.groupBy("image_name").agg(F.min("image_path").alias("kept_path"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(shared.drop("n"), "image_name").where("image_path <> kept_path").select("image_path", "image_name", "kept_path")


def one_photo_per_key(pixels: DataFrame) -> DataFrame:
    """Decoded photos with one photo per normalized key: the smallest raw path wins.

    The few photos that lose are removed by an anti join, broadcast when their
    count allows, so the pixel bytes themselves are never shuffled.
    """
    losers = photos_without_key(pixels).select("image_path")
    return pixels.join(broadcast_if_small(losers, MAX_BROADCAST_IMAGE_ROWS), "image_path", "left_anti")


def photos_of_keys(pixels: DataFrame, names: DataFrame) -> DataFrame:
    """Decoded photos of the given ``image_name`` s, one photo per key: the smallest raw path.

    The choice is made on the path column; the pixels then take part in a single join, without
    a shuffle while the chosen paths are few enough to broadcast.
    """
    paths = pixels.select("image_path", normalize_key("image_path").alias("image_name")).join(names, "image_name", "left_semi")
    chosen = paths.groupBy("image_name").agg(F.min("image_path").alias("image_path")).select("image_path").checkpoint()
    return pixels.join(broadcast_if_small(chosen, MAX_BROADCAST_IMAGE_ROWS), "image_path", "left_semi")


def write_image_table(images: DataFrame, path: str) -> None:
    """Store images (one per key) in Parquet in a new folder.

    Files hold few images: writers and readers keep up to thousands of rows of a file in memory at once.
    So do the Python steps that make the images, which get as few at a time while this writes.
    """
    conf = images.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, str(FILE_IMAGES))
    try:
        images.write.mode("errorifexists").option("maxRecordsPerFile", FILE_IMAGES).parquet(path)
    finally:
        conf.set(BATCH_ROWS, before)


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(IMAGE_SCHEMA).parquet(path)
