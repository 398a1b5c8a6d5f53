"""Feature and file jobs against their reference SQL, plus round-trip and rewrite laws."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from detectframe.operators import features as FE


def test_latest_features_tie_rules(spark):
    t = dt.datetime(2025, 3, 1)
    nan = float("nan")
    rows = [("a", "m", [1, 2], [1.0, 2.0], t), ("a", "m", [1, 2], [1.0, nan], t),
            ("a", "m", [1, 2], [0.0, 9.0], t - dt.timedelta(days=1)),
            ("b", "m", [1, 2], [1.0, nan], t), ("b", "m", [1, 2], [1.0, 5.0], t),
            ("c", "m", [1, 2], [1.0], t), ("c", "m", [1, 2], [1.0, 0.0], t)]
    df = spark.createDataFrame(rows, "image_name string, model_name string, shape array<int>, "
                                     "values array<float>, computed_at timestamp")
    got = {r.image_name: (list(r["values"]), r.valid) for r in FE.latest_features(df).collect()}
    assert got["a"] == ([1.0, 2.0], True)
    assert got["b"] == ([1.0, 5.0], True)
    assert got["c"] == ([1.0], False)
