"""Disk that stored intermediate tables leave in use."""

from __future__ import annotations

import time

from detectframe.llm.storage import FREE_SHUFFLES, saved


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_shuffle_files_go_with_the_write(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(1000).selectExpr("id % 10 AS a").groupBy("a").count()
    stored = saved(counts, "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:        # they are deleted in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, counts.collect())) == [(a, 100) for a in range(10)]
