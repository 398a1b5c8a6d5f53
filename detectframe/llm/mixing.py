"""Mixing documents of several sources to target shares of words.

Each document gets a hash-random key.  Within a source, documents are ranged by key into buckets, the
buckets' word counts are summed up front to back, and each document learns how many words of its source
come before it.  A source gives whole passes over its documents while they fit its target, then
documents in key order up to the target.  No source is sorted or summed in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from detectframe.llm.columns import WORD, as_rows
from detectframe.llm.storage import saved

BUCKET_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words, split by weight, at most ``max_epochs`` times its own.

    ``sizes`` has one row per source (``source``, ``source_size``).  A source whose share by weight
    exceeds its limit gets the limit, and the rest goes to the others by weight.  In order of limit per
    unit of weight, the sources at their limit come first, so running sums find where they end.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = (sizes.withColumn("place", F.row_number().over(order) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("most", max_epochs * F.col("source_size")))
    fill = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    filled = (weighed.withColumn("total", share * F.sum("source_size").over(everything))
              .withColumn("left_over", F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left_over") / F.col("weight_left"))
              .withColumn("open", F.col("level") * F.col("weight") < F.col("most")))
    first_open = F.min(F.when(F.col("open"), F.struct((F.col("most") / F.col("weight")).alias("limit"), "place", "level"))).over(everything)
    return (filled.withColumn("level", first_open["level"])
            .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
                  seed: int = 11) -> DataFrame:
    """How often the mix takes each row of ``docs``: doc_id, text_key, source, size, source_size, target, times, taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  Sizes are words split
    at ASCII white space; a null text has none.  Sources in code point order, null last, have the
    ``weights`` in turn; see ``source_targets``.  ``times`` is the number of whole copies taken.  The
    document that a target falls into is taken if at least half of it fits.  Equal rows count each by itself;
    they share a key and are taken together, up to one of them.  The same input and seed give the same mix.
    """
    keyed = saved(as_rows(docs).select(
        F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_key"), F.col("row.source").alias("source"),
        F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.xxhash64("row.text")).alias("key")), "mix-sizes")
    # Equal rows become one row with a count, as nothing else tells them apart.
    unique = keyed.groupBy("source", "key", "doc_id", "text_key", "size").agg(F.count("*").alias("copies"))
    totals = saved(keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows")), "mix-sources")
    targets = source_targets(totals.select("source", "source_size"), weights, share, max_epochs)
    named = totals.select(F.col("source").alias("of_source"), (F.col("n_rows") / BUCKET_ROWS + 1).cast("long").alias("n_buckets"))
    ranged = (unique.join(named, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
              .withColumn("bucket", (F.shiftrightunsigned("key", 32) * F.col("n_buckets") / 2**32).cast("long")).drop("n_buckets"))
    buckets = (ranged.groupBy("source", "bucket").agg(F.sum(F.col("size") * F.col("copies")).alias("held"))
               .withColumn("earlier", F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held"))
               .join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
               .select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), "earlier", "source_size", "target"))
    within = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "text_key")
    placed = (ranged.withColumn("inside", F.sum(F.col("size") * F.col("copies")).over(within) - F.col("size") * F.col("copies"))
              .join(buckets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
              .withColumn("before", F.col("earlier") + F.col("inside") + F.col("copy") * F.col("size")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    return (placed.withColumn("times", (passes + (F.col("before") + F.col("size") / 2 < rest).cast("long")).cast("long"))
            .withColumn("taken", F.col("times") * F.col("size"))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "times", "taken"))


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken")
