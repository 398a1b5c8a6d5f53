"""Positions in an order without funnelling a group through one task.

``row_number()`` over a window with no partition, or over a partition that holds
a third of the table, runs in a single task.  ``dense_position`` instead cuts
each group into buckets of the ordering key (ranges of ``line_no``, prefixes of
a hash), numbers rows inside each bucket in parallel, and adds the counts of the
earlier buckets of the same group.  Only the small table of per-bucket counts
goes through a per-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detectframe.operators.sizing import MAX_BROADCAST_RUNS, broadcast_if_small

# Rows per ordering bucket when buckets are ranges of an integer key.
DEFAULT_BUCKET_WIDTH = 1 << 16


def range_bucket(order_col: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of an integer ordering key: ``floor(key / width)``."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def hash_prefix_bucket(hex_col: str | Column, n_chars: int = 4) -> Column:
    """Bucket of a hex digest ordering key: its first ``n_chars`` digits as a number."""
    return F.conv(F.substring(hex_col, 1, n_chars), 16, 10).cast("long")


def dense_position(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                   bucket: Column, position_col: str = "position",
                   group_size_col: str | None = None, weight: Column | None = None) -> DataFrame:
    """Add the 0-based position of each row within its group, in ``order_cols`` order.

    ``bucket`` must be monotone in the ordering (a row in a lower bucket sorts
    before every row of a higher bucket); ``order_cols`` must break all ties.
    With ``weight``, the position is the sum of the weights of the earlier rows
    of the group instead of their count.  With ``group_size_col``, the group's
    total (row count, or weight sum) is added as well.
    """
    group_cols = list(group_cols)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    # One column holds the group and the bucket.  Rows are joined by it where the window has put them already, and as a
    # struct it also matches groups that are NULL (an unparsable label).
    keyed = df.withColumn("_part", F.struct(*group_cols, bucket.alias("_bucket"))).withColumn("_w", w)
    in_bucket = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    # Rows move before their order is computed, so a hash that only orders them isn't shuffled.
    numbered = keyed.repartition("_part").withColumn("_before", F.coalesce(F.sum("_w").over(in_bucket), F.lit(0)))
    counts = keyed.groupBy("_part").agg(F.sum("_w").alias("_bucket_n")).select("_part.*", "_bucket_n")
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0)))
    if group_size_col:
        offsets = offsets.withColumn(group_size_col, F.sum("_bucket_n").over(group))
    else:
        offsets = offsets.where("_offset <> 0")         # only groups that reach into a second bucket
    offsets = offsets.select(F.struct(*group_cols, "_bucket").alias("_of_part"), "_offset", *([group_size_col] if group_size_col else []))
    joined = numbered.join(offsets, F.col("_part") == F.col("_of_part"), "left")
    position = (F.coalesce("_offset", F.lit(0)) + F.col("_before")).cast("long")
    return joined.select(*[F.col(f"_part.{c}") if c in group_cols else F.col(c) for c in df.columns],
                         *([group_size_col] if group_size_col else []), position.alias(position_col))


def global_position(df: DataFrame, order_col: str, position_col: str = "position",
                    width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """0-based rank of each row by a unique integer key over the whole table."""
    return dense_position(df.withColumn("_all", F.lit(0)), ["_all"], [order_col],
                          range_bucket(order_col, width), position_col).drop("_all")


def sorted_position(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    position_col: str = "position", n_ranges: int | None = None) -> DataFrame:
    """0-based position within each group in ``order_cols`` order, for any sortable key.

    Rows are range-partitioned on (group, order) with sampled bounds, so each
    range holds a similar number of rows however the key values are spread, and
    sorted and numbered there; the rows of a group in earlier ranges are then
    added.  Only the small table of per-range counts (at most ranges + groups)
    is windowed and joined back.  ``order_cols`` must break all ties within a
    group.  Needs a checkpoint folder (``SparkContext.setCheckpointDir``).
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    n = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group_cols, *order_cols).sortWithinPartitions(*group_cols, *order_cols)
    # Saved once (a reliable checkpoint): the counts and the rows must see the
    # same sampled range bounds, which two separate evaluations would not share.
    numbered = ranged.withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    counts = numbered.groupBy("_range", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_shift", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).drop("_n", "_first")
    offsets = offsets.withColumnsRenamed({c: f"_o_{c}" for c in ["_range", *group_cols]}).checkpoint()
    cond = [numbered[c].eqNullSafe(F.col(f"_o_{c}")) for c in ["_range", *group_cols]]
    joined = numbered.join(broadcast_if_small(offsets, MAX_BROADCAST_RUNS), cond)
    out = joined.withColumn(position_col, F.col("_row") + F.col("_shift"))
    return out.drop("_range", "_row", "_shift", *[f"_o_{c}" for c in ["_range", *group_cols]])
