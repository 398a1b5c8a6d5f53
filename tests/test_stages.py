"""Outputs of training stages, found by name."""

from __future__ import annotations
from detectframe.plans.stages import stage_outputs
from detectframe.session import finish_stage, newest_output, newest_run, output_path


def test_newest_complete_output(spark, tmp_path):
    assert newest_output(spark, "made-up stage") is None
    for n in (3, 5):
        root = output_path(spark, "made-up stage", str(tmp_path))
        spark.range(n).write.parquet(f"{root}/rows")
        assert finish_stage(spark, "made-up stage", root, "rows").count() == n
        assert newest_output(spark, "made-up stage").count() == n and newest_run(spark, str(tmp_path)) == root
        spark.range(9).write.parquet(output_path(spark, "made-up stage", str(tmp_path)) + "/rows")      # a run that stopped before its end
    assert newest_output(spark, "made-up stage").count() == 5
