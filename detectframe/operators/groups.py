"""Groups of rows that are linked, also through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.session import work_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the ``(a, b)`` links; nodes have the same root if links connect them.

    Each pass merges every node into the one of lowest hash among itself and its neighbours, and keeps the links
    between what is left.  Hashes change with the pass, so a constant share of the nodes goes each time, in long
    chains too.  The merges are then followed back from the last pass to the first.
    """
    work_dir(links.sparkSession)
    left = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct().checkpoint()
    merged: list[DataFrame] = []
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(merged)), c), F.col(c).alias("node"))
        step = (left.groupBy("a").agg(F.min(order("b")).alias("low")).select(F.col("a").alias("node"), F.least("low", order("a"))["node"].alias("root"))
                .checkpoint())
        left = (left.join(step.toDF("a", "of_a"), "a").join(step.toDF("b", "of_b"), "b").where("of_a <> of_b")
                .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct().checkpoint())
        merged.append(step)
    if not merged:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = merged.pop()
    while merged:
        found = merged.pop().join(found.toDF("root", "later"), "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
