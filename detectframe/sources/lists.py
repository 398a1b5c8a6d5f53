"""Whitespace annotation list files: a count line, a header, then data rows.

Line 1 holds a row count that is never trusted and line 2 a header; both are
dropped.  Fields are maximal runs of non-white-space characters.  A category
row has an image path and an integer label; a box row an image path and four
integer pixel corners (leading zeros and signs allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^[+-]?[0-9]+$"

PARSED_LIST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("category_label", T.IntegerType()),
    T.StructField("x_1", T.IntegerType()),
    T.StructField("y_1", T.IntegerType()),
    T.StructField("x_2", T.IntegerType()),
    T.StructField("y_2", T.IntegerType()),
    T.StructField("parsed", T.BooleanType()),
])


def _int_field(fields: Column, i: int) -> Column:
    """Field ``i`` (1-based) as INT when it is a base-10 integer in range, else NULL."""
    v = F.try_element_at(fields, F.lit(i))
    return F.when(v.rlike(_INTEGER), v.try_cast("long")).cast("long")


def split_lines(files: DataFrame) -> DataFrame:
    """Data lines of each delivered file: ``file_name, kind, delivered_at, line_number, fields``.

    Lines split at LF with a trailing CR removed; the first two lines and lines
    empty after trimming are dropped.
    """
    lines = files.select("file_name", "kind", "delivered_at",
                         F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "line"))
    line = F.regexp_replace(F.col("line"), "\r$", "")
    stripped = F.regexp_replace(line, r"^\s+|\s+$", "")
    return (lines.withColumn("text", stripped)
            .where((F.col("pos") >= 2) & (F.length("text") > 0))
            .select("file_name", "kind", "delivered_at",
                    (F.col("pos") + 1).cast("int").alias("line_number"),
                    F.split(F.col("text"), r"\s+").alias("fields")))


def _int_ok(c: Column) -> Column:
    return c.isNotNull() & c.between(-(2 ** 31), 2 ** 31 - 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of split data lines, with ``parsed`` telling whether the line is well formed."""
    n = F.size("fields")
    is_cat = F.col("kind") == "category"
    label = _int_field(F.col("fields"), 2)
    corners = [_int_field(F.col("fields"), i) for i in (2, 3, 4, 5)]
    cat_ok = is_cat & (n == 2) & _int_ok(label)
    box_ok = (F.col("kind") == "bbox") & (n == 5)
    for c in corners:
        box_ok = box_ok & _int_ok(c)
    return lines.select(
        "file_name", "line_number", "kind", "delivered_at",
        F.element_at("fields", 1).alias("image_name"),
        F.when(cat_ok, label).cast("int").alias("category_label"),
        *[F.when(box_ok, c).cast("int").alias(name) for c, name in zip(corners, ("x_1", "y_1", "x_2", "y_2"))],
        F.coalesce(cat_ok | box_ok, F.lit(False)).alias("parsed"))


def read_annotation_list(files: DataFrame) -> DataFrame:
    """Parse delivered list files (``file_name, kind, content``) into typed rows, one per data line."""
    if "delivered_at" not in files.columns:
        files = files.withColumn("delivered_at", F.lit(None).cast("timestamp"))
    return parse_lines(split_lines(files)).drop("delivered_at")


def read_list_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read list files from a folder (one text per file) and parse them as ``kind``."""
    texts = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"),
                     F.lit(kind).alias("kind")))
    return read_annotation_list(texts)
