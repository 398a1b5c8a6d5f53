"""Laws the jobs promise: symmetric bounded overlap, box-form round trips, sparse equals dense."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from detectframe.functions import geometry as G
from detectframe.operators import targets as TG
from detectframe.plans import preparation as P


def test_iou_is_symmetric_and_bounded(spark, sf001):
    rows = P.box_iou(spark, sf001).collect()
    by_pair = {(r.image_name, r.object_a, r.object_b): r for r in rows}
    assert rows
    for (img, a, b), r in by_pair.items():
        other = by_pair[(img, b, a)]
        assert r.iou == pytest.approx(other.iou, abs=1e-12)
        assert r.intersection == pytest.approx(other.intersection, abs=1e-9)
    prepared = {(r.image_name, r.object_idx): r for r in P.prepared_boxes(spark, sf001).collect()}
    for (img, a, b), r in by_pair.items():
        pa, pb = prepared[(img, a)], prepared[(img, b)]
        if min(pa.width_x, pa.width_y, pb.width_x, pb.width_y) >= 0:
            assert -1e-12 <= r.iou <= 1 + 1e-12


@pytest.mark.parametrize("extent", [13.0, 608.0])
def test_corners_round_trip(spark, sf001, extent):
    corners = P.center_to_corners(spark, sf001, extent, extent)
    cx, wx = G.corners_to_center(F.col("left"), F.col("right"), extent)
    cy, wy = G.corners_to_center(F.col("top"), F.col("bottom"), extent)
    back = {(r.image_name, r.object_idx): r for r in corners.select(
        "image_name", "object_idx", cx.alias("cx"), cy.alias("cy"), wx.alias("wx"), wy.alias("wy")).collect()}
    for r in P.prepared_boxes(spark, sf001).collect():
        b = back[(r.image_name, r.object_idx)]
        assert (b.cx, b.cy, b.wx, b.wy) == pytest.approx((r.center_x, r.center_y, r.width_x, r.width_y), abs=1e-9)


def test_non_square_grid_cells(spark):
    df = spark.createDataFrame([("a", 0, 1, .1, .9, .1, .1), ("a", 1, 1, 1.0, 1.0, .1, .1),
                                ("a", 2, 1, -.1, .5, .1, .1)],
                               "image_name string, object_idx int, category_label int, center_x double, "
                               "center_y double, width_x double, width_y double")
    got = {r.object_idx: (r.cell_y, r.cell_x) for r in TG.assign_grid_cells(df, 4, 8).collect()}
    assert got == {0: (3, 0), 1: (3, 7)}
