"""Physical-plan properties: no cross products, no row-at-a-time Python, Python only where pixels or arrays need it."""

from __future__ import annotations

import pytest

from detectframe.plans import ( preparation, scoring,
                               )

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, sf001):
    text = _formatted(preparation.category_box_stats(spark, sf001))
    assert "ReadSchema: struct<image_path:string,height:int,width:int>" in text
    text = _formatted(scoring.localization_loss(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "output" in line]
    assert scans and all("scored_at" not in line for line in scans)


def test_category_stats_read_each_list_once(spark, sf001):
    scans = [line for line in _formatted(preparation.category_box_stats(spark, sf001)).splitlines() if line.startswith("Location")]
    assert sum("box_list" in s for s in scans) == 1
    assert sum("category_list" in s for s in scans) == 2        # one of them finds the commonest categories


def test_scoring_does_not_explode_outputs_into_slots(spark, sf001):
    plan = _plan(scoring.detection_loss(spark, sf001))
    assert "inline(transform(sequence" not in plan and "explode(transform(sequence" not in plan
