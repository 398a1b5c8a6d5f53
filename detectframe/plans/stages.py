"""The stages of a training run, one after another, each leaving its output where the next finds it by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectframe.plans import models, scoring, targets
from detectframe.plans.preparation import prepared_checkpoint
from detectframe.session import newest_output

STAGES = {
    "training_targets": targets.training_targets,
    "training_examples": targets.training_examples,
    "score_detections": scoring.score_detections,
    "unpack_predictions": scoring.unpack_predictions,
    "fit_head": models.fit_head,
}


def stage_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage, then look each output up by the stage's name alone: ``stage, n_rows``.

    Any session with the same work folder reads them with ``session.newest_output(spark, stage)``.  It gives
    the newest output whose run was completed; one that stopped halfway is never found.
    Boxes are prepared once for all stages, and examples are made from the targets that the stage before has written.
    """
    prepared = prepared_checkpoint(spark, data_dir)
    given = {"training_targets": {"prepared": prepared}, "fit_head": {"prepared": prepared}}
    for stage, job in STAGES.items():
        output = job(spark, data_dir, **given.get(stage, {}))
        if stage == "training_targets":
            given["training_examples"] = {"targets": output}
    found = [newest_output(spark, stage).agg(F.lit(stage).alias("stage"), F.count("*").alias("n_rows")) for stage in STAGES]
    return reduce(DataFrame.unionByName, found)
