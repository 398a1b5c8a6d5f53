"""Session settings and the shared work folder.

Jobs that write tables (prepared boxes, targets, anchor files, images) put them
under the folder named by ``spark.checkpoint.dir``, each run in a new folder.  On a cluster that folder is
shared storage chosen by the operator; it is read from the session and never
replaced.  Only a local session without one gets a fresh private folder.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting), UTC timestamps and Arrow transfer for Python steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Image rows are wide (about 1 MB each): keep Arrow and Parquet batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


FINISHED_RUNS = "finished_at long, run string"
FINISHED_OUTPUTS = "finished_at long, path string"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "detectframe") -> SparkSession:
    """A session with the recommended settings; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local session
    without it gets a new private folder (registered as its checkpoint folder);
    a cluster session without it is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    folder = tempfile.mkdtemp(prefix="detectframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_stamp() -> str:
    """A new, time-ordered name for one run's output: ``run-<UTC time>-<random>``."""
    return f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A new folder for one run of a job: ``<out_dir or <work dir>/<name>>/run-<stamp>``.

    Jobs write only into folders they create this way, so a rerun never deletes
    or overwrites earlier output; the job returns what it has just written.
    """
    base = out_dir.rstrip("/") if out_dir else f"{work_dir(spark)}/{name}"
    return f"{base}/{run_stamp()}"


def data_name(data_dir: str) -> str:
    """A folder name for the output made from one data folder."""
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.strip("/"))


def finish_run(spark: SparkSession, path: str) -> None:
    """Record a run folder as complete, which makes it the newest one for readers of its parent folder."""
    base, run = path.rsplit("/", 1)
    (spark.createDataFrame([(time.time_ns(), run)], FINISHED_RUNS).coalesce(1)
     .write.mode("append").parquet(f"{base}/finished"))


def newest_run(spark: SparkSession, base: str) -> str | None:
    """The run folder under ``base`` that was completed last; runs that stopped halfway don't count."""
    try:
        finished = spark.read.schema(FINISHED_RUNS).parquet(f"{base}/finished")
    except AnalysisException:
        return None
    newest = finished.agg(F.max(F.struct("finished_at", "run")).alias("newest")).first().newest
    return f"{base}/{newest.run}" if newest else None


def finish_stage(spark: SparkSession, stage: str, root: str, table: str) -> DataFrame:
    """Record a run folder as complete and its ``table`` as the newest output of a stage, and read that table.

    ``newest_output`` finds it by the stage's name alone, wherever the run folder lies.
    """
    finish_run(spark, root)
    (spark.createDataFrame([(time.time_ns(), f"{root}/{table}")], FINISHED_OUTPUTS).coalesce(1)
     .write.mode("append").parquet(f"{work_dir(spark)}/stages/{stage}"))
    return spark.read.parquet(f"{root}/{table}")


def newest_output(spark: SparkSession, stage: str) -> DataFrame | None:
    """The newest complete output of a stage, also from another session with the same work folder; None if there is none."""
    try:
        finished = spark.read.schema(FINISHED_OUTPUTS).parquet(f"{work_dir(spark)}/stages/{stage}")
    except AnalysisException:
        return None
    return spark.read.parquet(finished.agg(F.max(F.struct("finished_at", "path")).alias("newest")).first().newest.path)


def state_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """The lasting folder of a stream (checkpoint and versioned outputs), reused on restart."""
    return out_dir.rstrip("/") if out_dir else f"{work_dir(spark)}/{name}"
