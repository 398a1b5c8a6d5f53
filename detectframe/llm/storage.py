"""Intermediate tables that several steps of one operator read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from detectframe.session import output_path

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder, and read back.

    Used where a step would otherwise run once for each of its readers.  It also cuts lineage: a
    lost executor costs its own tasks, not the steps before.  Tables of very wide rows set ``rows_per_file``
    (0: no limit), since writers and readers hold up to thousands of rows of a file at once.

    Spark deletes the shuffle files of this write when it ends.  Otherwise those of all steps would stay on the
    executors' disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = output_path(spark, f"llm/{name}")
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
