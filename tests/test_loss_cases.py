"""Hand-computed loss cases on decoded predictions: a 13 x 13 grid, five anchors, five classes.

Truth objects (label, center_x, center_y, width, height): sample 0 holds (1, .5, .5, .5, .5),
sample 1 holds (5, .25, .25, .2, .1), sample 2 holds (1, .5, .5, .5, .5) and (2, .75, .75, .75, .75).
Unlisted anchors of an occupied cell predict an all-zero box.
"""

from __future__ import annotations

import math

import pytest

from detectframe.operators import loss as L

G, A, C = 13, 5, 5
TRUTH = {0: [(1, .5, .5, .5, .5)], 1: [(5, .25, .25, .2, .1)], 2: [(1, .5, .5, .5, .5), (2, .75, .75, .75, .75)]}
ZERO = (0.0, 0.0, 0.0, 0.0)

SCHEMA = ("output_id long, grid int, conf_all double, cells array<struct<cell_y:int,cell_x:int,center_x:double,"
          "center_y:double,sqrt_w:double,sqrt_h:double,category_label:int,slots:array<struct<anchor_idx:int,"
          "pred_x:double,pred_y:double,pred_sqrt_w:double,pred_sqrt_h:double,pred_conf:double,"
          "class_probs:array<double>>>>>")


def _cell(obj, boxes, confs=None, probs=None):
    label, cx, cy, w, h = obj
    slots = []
    for a in range(A):
        x, y, bw, bh = boxes.get(a, ZERO)
        slots.append((a, x, y, math.sqrt(bw), math.sqrt(bh), (confs or {}).get(a, 0.0),
                      (probs or {}).get(a, [0.0] * C)))
    return (min(int(cy * G), G - 1), min(int(cx * G), G - 1), cx, cy, math.sqrt(w), math.sqrt(h), label, slots)


def _losses(spark, outputs):
    """outputs: list of (output_id, conf_all, cells)."""
    df = spark.createDataFrame([(i, G, conf_all, cells) for i, conf_all, cells in outputs], SCHEMA)
    return {r.output_id: r for r in L.output_losses(L.match_cells(df)).collect()}


@pytest.mark.parametrize("sample,boxes,want", [
    (0, [{2: (.5, .5, .5, .5)}], 0.0),
    (1, [{}], 2.125),
    (0, [{2: (.25, .25, .5, .5)}], 0.625),
    (0, [{2: (.5, .5, .4, .4)}], 0.055728),
    (2, [{2: (.25, .25, .4, .4)}, {2: (.5, .5, .6, .6)}], 1.389320),
])
def test_localization(spark, sample, boxes, want):
    cells = [_cell(o, b) for o, b in zip(TRUTH[sample], boxes)]
    assert _losses(spark, [(1, 0.0, cells)])[1].loc_loss == pytest.approx(want, abs=1e-5)


def test_localization_two_samples(spark):
    s1 = [_cell(TRUTH[1][0], {})]
    s2 = [_cell(TRUTH[2][0], {2: (.25, .25, .4, .4)}), _cell(TRUTH[2][1], {2: (.5, .5, .6, .6)})]
    got = _losses(spark, [(1, 0.0, s1), (2, 0.0, s2)])
    assert got[1].loc_loss + got[2].loc_loss == pytest.approx(3.514320, abs=1e-5)
    assert got[1].n_responsible == 5


@pytest.mark.parametrize("sample,resp,elsewhere,want", [
    (0, [1.0], [], 0.0), (0, [.5], [], .25), (0, [.5], [.75, 1.0], 1.03125), (2, [1.0, .5], [1.0], .75)])
def test_confidence(spark, sample, resp, elsewhere, want):
    cells = [_cell(o, {0: o[1:]}, {0: c}) for o, c in zip(TRUTH[sample], resp)]
    conf_all = sum(.5 * c * c for c in resp + elsewhere)
    assert _losses(spark, [(1, conf_all, cells)])[1].conf_loss == pytest.approx(want, abs=1e-9)


def test_confidence_two_samples(spark):
    a = [_cell(TRUTH[0][0], {0: TRUTH[0][0][1:]}, {0: .75})]
    b = [_cell(TRUTH[1][0], {0: TRUTH[1][0][1:]}, {0: .5})]
    got = _losses(spark, [(1, .5 * .75 ** 2 + .5, a), (2, .5 * .5 ** 2 + .5, b)])
    assert got[1].conf_loss + got[2].conf_loss == pytest.approx(1.3125, abs=1e-9)


@pytest.mark.parametrize("objs,want", [
    ([((1, .5, .5, .5, .5), [1, 0, 0, 0, 0])], 0.0),
    ([((2, .5, .5, .5, .5), [.5, .5, 0, 0, 0])], .5),
    ([((3, .5, .5, .5, .5), [0, .25, .75, 0, 0]), ((4, .75, .75, .75, .75), [0, 0, 0, 1, 0])], .125),
])
def test_category(spark, objs, want):
    cells = [_cell(o, {0: o[1:]}, None, {0: [float(x) for x in p]}) for o, p in objs]
    assert _losses(spark, [(1, 0.0, cells)])[1].cat_loss == pytest.approx(want, abs=1e-9)


def test_perfect_prediction_scores_zero(spark):
    cells = [_cell(o, {0: o[1:]}, {0: 1.0}, {0: [1.0 if i + 1 == o[0] else 0.0 for i in range(C)]})
             for o in TRUTH[2]]
    r = _losses(spark, [(1, .5 * 2, cells)])[1]
    assert r.total_loss == pytest.approx(0.0, abs=1e-5)
