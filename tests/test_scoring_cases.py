"""Scoring on made-up dirty outputs (superseded, short, NaN, extreme logits) and decoder golden values."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import TABLES, assert_same, scale_dir
from detectframe.functions import activations as ACT
from detectframe.plans import scoring as P


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    """sf0.01 tables with extra raw outputs made up for this test."""
    src = scale_dir("sf0.01")
    out = tmp_path_factory.mktemp("dirty")
    for t in TABLES:
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), out / f"{t}.parquet")
    raw = pq.read_table(os.path.join(src, "raw_outputs.parquet"))
    rows = raw.to_pylist()
    base = rows[0]
    n = len(base["output"])
    later = base["scored_at"] + dt.timedelta(days=1)
    extra = [
        dict(base, output_id=101, scored_at=later),                                   # supersedes output 1
        dict(base, output_id=102, output=base["output"][:100]),                       # too short
        dict(base, output_id=103, epoch=90, output=[float("nan") if i == 7 else v
                                                    for i, v in enumerate(base["output"])]),
        dict(base, output_id=104, epoch=91, output=[10000.0 if i % 2 else -10000.0 for i in range(n)]),
        dict(base, output_id=105, epoch=92, output=[0.0] * n),
        dict(base, output_id=106, epoch=93, output=[1000.0 if i % 3 else -1000.0 for i in range(n)]),
    ]
    pq.write_table(pa.Table.from_pylist(rows + extra, schema=raw.schema), out / "raw_outputs.parquet")
    return str(out)


CASES = [
    ("validate_raw_outputs", P.validate_raw_outputs, P.VALIDATE_RAW_OUTPUTS_SQL),
    ("scoring_quarantine", P.scoring_quarantine, P.SCORING_QUARANTINE_SQL),
    ("unpack_predictions", P.unpack_predictions, P.UNPACK_PREDICTIONS_SQL),
    ("decode_sizes", P.decode_sizes, P.DECODE_SIZES_SQL),
    ("decode_scores", P.decode_scores, P.DECODE_SCORES_SQL),
    ("match_best_anchor", P.match_best_anchor, P.MATCH_BEST_ANCHOR_SQL),
    ("score_detections", P.score_detections, P.SCORE_DETECTIONS_SQL),
    ("detection_loss", P.detection_loss, P.DETECTION_LOSS_SQL),
    ("per_category_loss", P.per_category_loss, P.PER_CATEGORY_LOSS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_dirty_outputs_match_sql(spark, dirty_dir, name, job, sql):
    assert_same(job(spark, dirty_dir), sql, dirty_dir)


def test_dirty_reasons_and_finite_losses(spark, dirty_dir):
    reasons = {(r.output_id, r.reason) for r in P.validate_raw_outputs(spark, dirty_dir).collect()}
    assert {(1, "superseded"), (102, "wrong_length"), (103, "nan_value")} <= reasons
    scored = {r.output_id: r for r in P.score_detections(spark, dirty_dir).collect()}
    assert 102 not in scored and 103 not in scored
    for oid in (104, 105, 106):
        r = scored[oid]
        assert all(math.isfinite(v) for v in (r.loc_loss, r.conf_loss, r.cat_loss, r.total_loss))
        assert r.n_responsible >= 1


def _size(spark, t, p):
    df = spark.createDataFrame([(float(t), float(p))], "t double, p double")
    return df.select(ACT.decode_size_raw(F.col("t"), F.col("p"))).first()[0]


@pytest.mark.parametrize("t,p,want", [(0, .5, .5), (200, .3, 1.026162), (-200, .05, .05), (-2, .05, .114218),
                                      (0, .05, .536713), (2, .05, .858805), (200, .05, .855632)])
def test_size_decoder_values(spark, t, p, want):
    assert _size(spark, t, p) == pytest.approx(want, abs=1e-6)


def test_extreme_sigmoid_and_softmax(spark):
    df = spark.createDataFrame([([-10000.0, 1000.0, 10000.0],)], "l array<double>")
    r = df.select(ACT.sigmoid(F.lit(-10000.0)).alias("lo"), ACT.sigmoid(F.lit(10000.0)).alias("hi"),
                  ACT.softmax(F.col("l")).alias("p")).first()
    assert (r.lo, r.hi) == (0.0, 1.0)
    assert list(r.p) == [0.0, 0.0, 1.0]


def test_unpack_reports_wrong_lengths(spark, dirty_dir, tmp_path):
    from table_checks import latest_run
    out = str(tmp_path / "unpack")
    P.unpack_predictions(spark, dirty_dir, out_dir=out)
    rejected = spark.read.parquet(latest_run(out) + "/rejected").collect()
    assert [(r.output_id, r.actual_length) for r in rejected] == [(102, 100)]
