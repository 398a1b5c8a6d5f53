"""Anchor box files: ``w0, h0, w1, h1, ...`` on the first line of a text file.

Sizes are fractions of the image, or grid units when any value exceeds 1 (then
divided by the grid size to become fractions).  Reading works on a table of
``(file_name, content)`` rows, so every anchor file of a folder is parsed in one
job; writing produces one text file per anchor set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DEFAULT_GRID = 13


def read_anchors(files: DataFrame) -> DataFrame:
    """Parse anchor files into ``file_name, anchor_idx, anchor_w, anchor_h, grid_units, valid``.

    Only the first line counts; pieces between commas are trimmed and must be
    decimal numbers, and their count even.  A file that fails yields one row with
    NULL ``anchor_idx`` and ``valid`` false.
    """
    first = F.element_at(F.split(F.col("content"), "\n"), 1)
    pieces = F.transform(F.split(first, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    parsed = files.select("file_name", pieces.alias("pieces"))
    numbers = F.transform("pieces", lambda p: F.when(p.rlike(_DECIMAL), p.try_cast("double")))
    ok = (F.forall("pieces", lambda p: p.rlike(_DECIMAL)) & (F.pmod(F.size("pieces"), F.lit(2)) == 0))
    with_nums = parsed.select("file_name", numbers.alias("nums"), ok.alias("valid"))
    grid_units = F.coalesce(F.exists("nums", lambda x: x > 1), F.lit(False))
    with_nums = with_nums.withColumn("grid_units", grid_units)
    pairs = F.transform(F.sequence(F.lit(0), (F.size("nums") / 2 - 1).cast("int")),
                        lambda i: F.struct(i.alias("anchor_idx"),
                                           F.element_at("nums", i * 2 + 1).alias("anchor_w"),
                                           F.element_at("nums", i * 2 + 2).alias("anchor_h")))
    bad = F.array(F.struct(F.lit(None).cast("int").alias("anchor_idx"),
                           F.lit(None).cast("double").alias("anchor_w"),
                           F.lit(None).cast("double").alias("anchor_h")))
    rows = with_nums.select("file_name", "grid_units", "valid",
                            F.when(F.col("valid"), pairs).otherwise(bad).alias("pairs"))
    return rows.select("file_name", F.inline("pairs"), "grid_units", "valid")


def normalize_anchors(anchors: DataFrame, grid_w: int = DEFAULT_GRID, grid_h: int = DEFAULT_GRID) -> DataFrame:
    """Valid anchors as fractions of the image: grid-unit files are divided by the grid size."""
    v = anchors.where(F.col("valid"))
    w = F.when(F.col("grid_units"), F.col("anchor_w") / F.lit(float(grid_w))).otherwise(F.col("anchor_w"))
    h = F.when(F.col("grid_units"), F.col("anchor_h") / F.lit(float(grid_h))).otherwise(F.col("anchor_h"))
    return v.select("file_name", "anchor_idx", w.alias("anchor_w"), h.alias("anchor_h"))


def anchor_line(anchors: DataFrame, group_col: str = "k") -> DataFrame:
    """One text line per anchor set: ``w0, h0, w1, h1, ...`` in anchor order.

    Numbers are written with Spark's shortest round-trip double formatting, so
    they read back to the same value.  A set holds at most a handful of anchors.
    """
    entries = F.array_sort(F.collect_list(F.struct("anchor_idx", "anchor_w", "anchor_h")))
    flat = F.flatten(F.transform(entries, lambda e: F.array(e["anchor_w"].cast("string"),
                                                             e["anchor_h"].cast("string"))))
    return anchors.groupBy(group_col).agg(F.array_join(flat, ", ").alias("line"))


def write_anchor_sets(sets: DataFrame, folder: str, group_col: str = "k") -> None:
    """Write one anchor text file per set: ``<folder>/<group_col>=<value>/part-*.txt``.

    Each set becomes a single line in a single row, and the rows are spread by
    set before writing, so every set folder holds exactly one file.  The
    folder must be new.
    """
    lines = anchor_line(sets, group_col)
    (lines.repartition(group_col).write.mode("errorifexists").partitionBy(group_col)
     .option("lineSep", "\n").text(folder))


def read_anchor_sets(spark: SparkSession, folder: str, group_col: str = "k") -> DataFrame:
    """Read back sets written by ``write_anchor_sets``: ``k, anchor_idx, anchor_w, anchor_h``."""
    files = spark.read.text(folder, wholetext=True)
    parsed = read_anchors(files.select(F.col(group_col).cast("string").alias("file_name"),
                                       F.col("value").alias("content")))
    return parsed.where(F.col("valid")).select(F.col("file_name").cast("int").alias(group_col), "anchor_idx",
                                               "anchor_w", "anchor_h")


def read_anchor_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every anchor text file of a folder as ``(file_name, content)`` rows."""
    return (spark.read.text(folder, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))
