"""Declared schemas of the stored tables and a loader for a folder of them.

Every table is one Parquet data set ``<data_dir>/<name>.parquet``.  Schemas are
declared, never inferred, so a reader only decodes the columns a plan asks for
and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORY_LIST = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("category_label", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

BOX_LIST = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("x_1", T.IntegerType()),
    T.StructField("y_1", T.IntegerType()),
    T.StructField("x_2", T.IntegerType()),
    T.StructField("y_2", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

PHOTO_FILES = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

PHOTO_PIXELS = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("n_channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

FEATURES = T.StructType([
    T.StructField("image_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
    T.StructField("computed_at", T.TimestampType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("parent_run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("input_size", T.IntegerType()),
    T.StructField("n_anchors", T.IntegerType()),
    T.StructField("n_classes", T.IntegerType()),
    T.StructField("anchor_file", T.StringType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
])

# Runs of multi-scale training: one row per round.
ROUND_RUNS = T.StructType([*RUNS.fields[:2], T.StructField("round", T.IntegerType()), *RUNS.fields[2:]])

TRAIN_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("batch_idx", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("loc_loss", T.DoubleType()),
    T.StructField("conf_loss", T.DoubleType()),
    T.StructField("cat_loss", T.DoubleType()),
    T.StructField("total_loss", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

RAW_OUTPUTS = T.StructType([
    T.StructField("output_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("output", T.ArrayType(T.FloatType())),
    T.StructField("scored_at", T.TimestampType()),
])

ANCHOR_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

LIST_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "category_list": CATEGORY_LIST,
    "box_list": BOX_LIST,
    "photo_files": PHOTO_FILES,
    "photo_pixels": PHOTO_PIXELS,
    "features": FEATURES,
    "runs": RUNS,
    "train_log": TRAIN_LOG,
    "raw_outputs": RAW_OUTPUTS,
    "round_runs": ROUND_RUNS,
    "round_outputs": RAW_OUTPUTS,
    "anchor_files": ANCHOR_FILES,
    "list_files": LIST_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).runs``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load(self.spark, self.data_dir, name)
        raise AttributeError(name)
