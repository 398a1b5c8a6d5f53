"""Anchor jobs against their reference SQL, k-means fixed-point laws and file round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same
from detectframe.operators import anchors as AO
from detectframe.operators import clustering as C
from detectframe.plans import anchors as P

CASES = [
    ("read_anchors", P.read_anchors, P.READ_ANCHORS_SQL),
    ("normalize_anchors", P.normalize_anchors, P.NORMALIZE_ANCHORS_SQL),
    ("assign_anchors", P.assign_anchors, P.ASSIGN_ANCHORS_SQL),
    ("anchor_mse", P.anchor_mse, P.ANCHOR_MSE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def _points(spark, pts):
    return spark.createDataFrame([(float(w), float(h)) for w, h in pts], "width_x double, width_y double")


def test_mse_example(spark):
    pts = _points(spark, [(.1, .1), (.1, .3), (.7, .8), (.9, .8)])
    r = AO.anchor_mse(pts, {"f": [(.1, .2), (.8, .8)]}).first()
    assert r.n_anchors == 2 and r.mse == pytest.approx(0.005)


def _check_fixed_point(points, centers):
    rows = points.collect()
    assign = {}
    for r in rows:
        d = [((r.width_x - cw) ** 2 + (r.width_y - ch) ** 2, i) for i, (cw, ch, _) in enumerate(centers)]
        assign.setdefault(min(d)[1], []).append((r.width_x, r.width_y))
    assert len(assign) == len(centers)
    for i, (cw, ch, n) in enumerate(centers):
        pts = assign[i]
        assert n == len(pts)
        assert cw == pytest.approx(sum(p[0] for p in pts) / n, abs=1e-6)
        assert ch == pytest.approx(sum(p[1] for p in pts) / n, abs=1e-6)
    areas = [(w * h, w) for w, h, _ in centers]
    assert areas == sorted(areas)


def test_kmeans_recovers_planted_clusters(spark):
    import random
    rng = random.Random(7)
    planted = [(.1, .15), (.4, .3), (.8, .85)]
    pts = [(cx + rng.uniform(-.02, .02), cy + rng.uniform(-.02, .02)) for cx, cy in planted for _ in range(40)]
    points = _points(spark, pts)
    centers = AO.fit_anchors(points, 3, seed=285)
    _check_fixed_point(points, centers)
    for (cw, ch, _), (pw, ph) in zip(centers, planted):
        assert abs(cw - pw) < .02 and abs(ch - ph) < .02
    one = AO.fit_anchors(points, 1)
    assert one[0][0] == pytest.approx(sum(p[0] for p in pts) / len(pts))


def test_counted_sizes_weigh_as_their_rows(spark):
    """A size that most boxes have is one row of a pass and still draws its center to itself."""
    pts = [(.5, .5)] * 900 + [(.1 + i / 1000, .2) for i in range(50)] + [(.52, .5)] * 30
    sizes = C.counted_sizes(_points(spark, pts))
    assert sizes.count() == 52 and sizes.where("n = 900").count() == 1
    for k in (2, 3, 7):
        _check_fixed_point(_points(spark, pts), AO.fit_anchors(_points(spark, pts), k))
    few = AO.fit_anchors(_points(spark, [(.1, .2)] * 5 + [(.3, .4)]), 4)
    assert [n for _, _, n in few] == [5, 1, 0, 0] and few[2][:2] == few[1][:2]
    with pytest.raises(ValueError):
        AO.fit_anchors(_points(spark, [(.1, .2)]).limit(0), 2)


def test_fit_anchors_job_is_fixed_point(spark, sf001):
    df = P.fit_anchors(spark, sf001)
    centers = [(r.anchor_w, r.anchor_h, r.n_points) for r in df.orderBy("anchor_idx").collect()]
    _check_fixed_point(P.box_sizes(spark, sf001).select("width_x", "width_y"), centers)


def test_sweep_written_files_read_back(spark, sf001, tmp_path):
    from detectframe.sources.anchors import read_anchor_sets
    out = str(tmp_path / "sets")
    sweep = P.sweep_anchors(spark, sf001, out_dir=out)
    rows = sweep.collect()
    mse = {r.k: r.mse for r in rows}
    assert sorted(mse) == list(range(1, 11))
    for k in range(2, 11):
        assert mse[k] <= mse[k - 1] * 1.01
    import glob
    runs = glob.glob(out + "/run-*")
    assert len(runs) == 1
    assert all(len(glob.glob(f"{runs[0]}/k={k}/*.txt")) == 1 for k in range(1, 11))
    back = sorted(tuple(r) for r in read_anchor_sets(spark, runs[0]).collect())
    assert back == sorted((r.k, r.anchor_idx, r.anchor_w, r.anchor_h) for r in rows)
    again = sorted(tuple(r) for r in P.write_anchors(spark, sf001, out_dir=out).collect())
    assert [r[:2] for r in again] == [r[:2] for r in back]
    assert all(a[2:] == pytest.approx(b[2:], abs=1e-9) for a, b in zip(again, back))


def test_fit_is_independent_of_partitioning(spark, sf001):
    pts = P.box_sizes(spark, sf001).select("width_x", "width_y")
    a = AO.fit_anchors(pts, 5, seed=285)
    b = AO.fit_anchors(pts.repartition(3).orderBy(F.rand(7)), 5, seed=285)
    assert [(round(w, 9), round(h, 9), n) for w, h, n in a] == [(round(w, 9), round(h, 9), n) for w, h, n in b]


def test_silhouette_matches_every_pair(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(c, .05, (15, 2)) for c in ((.2, .3), (.5, .5), (.8, .4))])
    anchors = [(.2, .3), (.5, .5), (.8, .4)]
    label = ((points[:, None] - np.array(anchors)) ** 2).sum(2).argmin(1)
    squared = ((points[:, None] - points) ** 2).sum(2)
    scores = []
    for i, own in enumerate(label):
        mean = {c: squared[i, label == c].sum() / ((label == c).sum() - (c == own)) for c in range(3)}
        a, b = mean[own], min(v for c, v in mean.items() if c != own)
        scores.append((b - a) / max(a, b))
    n, score = AO.silhouette(spark.createDataFrame(points.tolist(), "width_x double, width_y double"), anchors)
    assert n == 3 and score == pytest.approx(np.mean(scores))
