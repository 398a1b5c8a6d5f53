"""Session helpers: each run gets a new output folder, stream state stays put, the checkpoint folder is the base."""

from __future__ import annotations

from detectframe.session import output_path, state_path, work_dir


def test_output_folders_are_new_per_run(spark, tmp_path):
    a = output_path(spark, "job", str(tmp_path))
    b = output_path(spark, "job", str(tmp_path))
    assert a != b and a.startswith(str(tmp_path) + "/run-") and b.startswith(str(tmp_path) + "/run-")
    c = output_path(spark, "job")
    assert c.startswith(work_dir(spark) + "/job/run-")


def test_state_folder_is_stable(spark, tmp_path):
    assert state_path(spark, "stream", str(tmp_path)) == state_path(spark, "stream", str(tmp_path)) == str(tmp_path)
    assert state_path(spark, "stream") == work_dir(spark) + "/stream"


def test_work_dir_is_the_checkpoint_folder(spark):
    assert work_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
