"""Streaming delivery ingestion: keep the annotation catalog current as list files arrive.

The stream reads delivered list files (``file_name, kind, delivered_at,
content``) and, per micro-batch:

1. validates the lines and appends the invalid ones to ``quarantine``, tagged
   with the batch id and an attempt name;
2. appends what its valid lines say of each image to ``changes``.  Readers merge
   the changes into the catalog.  Once they hold as many rows as the catalog,
   the batch stores the merged catalog as a new version, in hash buckets of the
   image name.  So what is written grows with the deliveries, not with their
   number times the catalog.

3. names its version in ``commits``, in one row, once everything is written.

Nothing is ever deleted or overwritten.  Readers take the newest committed
version of each bucket and the newest committed attempt of each batch, so what a
stopped batch left behind is never read, neither by others nor by its own replay.  Merging is idempotent and
independent of arrival order (see ``operators.ingest``): a delivery processed
twice, or one older than a delivery already merged, leaves the catalog as the
batch job would build it.  Progress is checkpointed in ``checkpoint``.  Old
bucket versions can be compacted away by the table's owner.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from detectframe.operators import ingest as IG

N_BUCKETS = 256


def bucket_of(image_name) -> F.Column:
    return F.pmod(F.xxhash64(image_name), F.lit(N_BUCKETS)).cast("int")


def version_name(batch: int) -> str:
    """A version that sorts by batch, then by attempt time (letters keep it a string column)."""
    return f"b{batch:012d}t{time.time_ns():020d}"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _append_version(df: DataFrame, path: str, version: str) -> None:
    (df.withColumn("bucket", bucket_of(F.col("image_name"))).withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("bucket", "version").parquet(path))


def _commit(spark: SparkSession, root: str, version: str) -> None:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root}/commits")


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of every bucket, with source columns and ``version``."""
    cat = spark.read.parquet(f"{root}/catalog").join(spark.read.parquet(f"{root}/commits"), "version", "left_semi")
    newest = cat.groupBy("bucket").agg(F.max("version").alias("version"))
    # At most N_BUCKETS rows: a bounded broadcast.
    return cat.join(F.broadcast(newest), ["bucket", "version"], "left_semi").drop("bucket")


def later_changes(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame | None:
    """Committed changes that the stored catalog doesn't hold yet; None before the first."""
    if not _exists(spark, f"{root}/changes"):
        return None
    newest = stored.agg(F.max("version")).first()[0] or ""
    changes = spark.read.parquet(f"{root}/changes").where(F.col("version") > newest)
    return changes.join(spark.read.parquet(f"{root}/commits"), "version", "left_semi").drop("version")


def current_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog with all later changes merged in, with source columns."""
    stored = stored_catalog(spark, root)
    changes = later_changes(spark, root, stored)
    stored = stored.drop("version")
    return stored if changes is None else IG.merge(*IG.catalog_candidates(stored.unionByName(changes)))


def initialize_catalog(spark: SparkSession, cats: DataFrame, boxes: DataFrame, root: str) -> None:
    """Write the base catalog (from the category and box lists) once, then mark it ready."""
    if _exists(spark, f"{root}/commits"):
        return
    bl, bb = IG.base_state(cats, boxes)
    version = version_name(0)
    _append_version(IG.merge(bl, bb), f"{root}/catalog", version)
    _commit(spark, root, version)


def merge_batch(spark: SparkSession, files: DataFrame, batch_id: int, root: str) -> None:
    """Quarantine the batch's invalid lines and bring its valid lines into the catalog."""
    version = version_name(batch_id + 1)
    lines = IG.delivery_lines(files).persist()
    try:
        (IG.quarantine(lines).withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(version))
         .write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{root}/quarantine"))
        new = IG.merge(IG.label_candidates(lines), IG.box_candidates(lines))
        stored = stored_catalog(spark, root)
        changes = later_changes(spark, root, stored)
        if changes is not None and changes.count() >= stored.count():
            labels, boxes = IG.catalog_candidates(current_catalog(spark, root).unionByName(new))
            _append_version(IG.merge(labels, boxes), f"{root}/catalog", version)
        else:
            new.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(f"{root}/changes")
        _commit(spark, root, version)
    finally:
        lines.unpersist()


def start(spark: SparkSession, source: DataFrame, cats: DataFrame, boxes: DataFrame, root: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over a streaming DataFrame of delivered list files."""
    initialize_catalog(spark, cats, boxes, root)
    writer = (source.writeStream.foreachBatch(lambda df, i: merge_batch(spark, df, i, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The current catalog: one row per image and box, with the winning label."""
    return current_catalog(spark, root).select(*IG.CATALOG_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines of every batch (newest committed attempt of each batch)."""
    q = spark.read.parquet(f"{root}/quarantine")
    q = q.join(spark.read.parquet(f"{root}/commits").withColumnRenamed("version", "attempt"), "attempt", "left_semi")
    newest = q.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return q.join(newest, ["batch_id", "attempt"], "left_semi").drop("attempt")
