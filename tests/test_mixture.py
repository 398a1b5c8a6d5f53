"""Normal mixtures over box sizes: planted clusters, the fixed point, and the written file."""

from __future__ import annotations

import numpy as np
import pytest

from detectframe.operators import anchors as AO
from detectframe.operators.mixture import VARIANCE_ADDED, fit_mixture
from detectframe.plans import anchors as P
from detectframe.session import newest_run
from detectframe.sources.anchors import read_anchor_folder, read_anchor_sets, read_anchors


def frame(spark, points):
    return spark.createDataFrame([tuple(map(float, p)) for p in points], "width_x double, width_y double")


def density(points, weights, means, covs):
    """Weight times density of every component at every point, written out with matrices."""
    out = []
    for weight, mean, cov in zip(weights, means, covs):
        d = points - mean
        out.append(weight * np.exp(-.5 * np.einsum("ni,ij,nj->n", d, np.linalg.inv(cov), d)) / (2 * np.pi * np.sqrt(np.linalg.det(cov))))
    return np.stack(out, 1)


def check_settled(points, weights, means, covs, log_likelihood):
    at = density(points, weights, means, covs)
    assert log_likelihood == pytest.approx(np.log(at.sum(1)).mean(), abs=1e-6)
    share = at / at.sum(1, keepdims=True)
    for i, (weight, mean, cov) in enumerate(zip(weights, means, covs)):
        s = share[:, i]
        new = (s[:, None] * points).sum(0) / s.sum()
        d = points - new
        assert weight == pytest.approx(s.mean(), abs=1e-4) and np.abs(new - mean).max() <= 1e-4
        assert np.abs((s[:, None] * d).T @ d / s.sum() + VARIANCE_ADDED * np.eye(2) - cov).max() <= 1e-4
    one = density(points, [1.0], [points.mean(0)], [np.cov(points.T, bias=True) + VARIANCE_ADDED * np.eye(2)])
    assert weights.min() > 0 and weights.sum() == pytest.approx(1) and log_likelihood >= np.log(one).mean() - 1e-6


def test_finds_stretched_clusters_that_kmeans_cuts(spark):
    rng = np.random.default_rng(1)
    planted = [(.5, .30), (.5, .42)]
    points = np.concatenate([np.column_stack([rng.normal(w, .12, 400), rng.normal(h, .012, 400)]) for w, h in planted]).clip(.01, 1)
    found, log_likelihood = fit_mixture(frame(spark, points), 2, 285)
    means = np.column_stack([found.w, found.h])
    assert np.abs(means - planted).max() < .02
    cut = AO.fit_anchors(frame(spark, points), 2)
    assert abs(cut[0][0] - cut[1][0]) > .1      # k-means splits by width instead
    covs = [np.array([[a, c], [c, b]]) for a, b, c in zip(found.var_w, found.var_h, found.cov)]
    check_settled(points, found.weight, means, covs, log_likelihood)


def test_repeated_few_and_odd_sizes(spark):
    few, _ = fit_mixture(frame(spark, [(.1, .2)] * 50 + [(.6, .5)] * 2 + [(0, .3), (-1, .2), (float("nan"), .5)]), 5, 1)
    assert np.allclose(few.w, [.1, .6], atol=1e-3) and np.allclose(few.weight, [50 / 52, 2 / 52], atol=1e-3)
    one, _ = fit_mixture(frame(spark, [(.1, .2), (.3, .4)]), 1, 1)
    assert one.w[0] == pytest.approx(.2) and one.cov[0] == pytest.approx(.01)
    with pytest.raises(ValueError):
        fit_mixture(frame(spark, [(0, 0)]), 2, 1)


def test_job_settles_and_writes_a_file(spark, sf0001, tmp_path):
    rows = P.mixture_anchors(spark, sf0001, out_dir=str(tmp_path)).orderBy("anchor_idx").collect()
    points = np.array([tuple(r) for r in P.box_sizes(spark, sf0001).where("width_x > 0 AND width_y > 0").select("width_x", "width_y").collect()])
    covs = [np.array([[r.var_w, r.cov_wh], [r.cov_wh, r.var_h]]) for r in rows]
    check_settled(points, np.array([r.weight for r in rows]), np.array([(r.anchor_w, r.anchor_h) for r in rows]), covs, rows[0].mean_log_likelihood)
    folder = newest_run(spark, str(tmp_path))
    assert sorted((r.anchor_w, r.anchor_h) for r in read_anchor_sets(spark, folder).collect()) == sorted((r.anchor_w, r.anchor_h) for r in rows)
    assert all(r.valid for r in read_anchors(read_anchor_folder(spark, f"{folder}/k=5")).collect())
