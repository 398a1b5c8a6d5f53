"""Multi-scale rounds: detections, precision and votes against plain Python, losses and targets against SQL."""

from __future__ import annotations

import os

import pytest
from detectframe.operators import detections as D
from detectframe.plans import refresh


def overlap(a, b):
    sides = [max(0.0, min(p + s / 2, q + t / 2) - max(p - s / 2, q - t / 2)) for p, s, q, t in ((a[0], a[2], b[0], b[2]), (a[1], a[3], b[1], b[3]))]
    common = sides[0] * sides[1]
    union = a[2] * a[3] + b[2] * b[3] - common
    return common / union if union else 0.0


def found(spark, rows):
    return spark.createDataFrame(rows, "output_id long, run_id long, image_name string, object_idx int, category_label int, confidence double, "
                                       "center_x double, center_y double, width double, height double")


@pytest.fixture(scope="module")
def annotated(spark):
    # Made-up boxes: two of one class in photo a, one of them listed twice, and one each of two classes in b.
    boxes = [("a", 0, 1, .2, .2, .2, .2), ("a", 1, 1, .2, .2, .2, .2), ("a", 2, 1, .7, .7, .2, .2), ("b", 0, 1, .5, .5, .2, .2), ("b", 1, 2, .5, .5, -.2, .2),
             ("b", 2, 2, .1, .1, .1, .1)]
    return D.truth_boxes(spark.createDataFrame(boxes, "image_name string, object_idx int, category_label int, center_x double, center_y double, width_x double, width_y double"))


def test_average_precision_of_hand_made_ranking(spark, annotated):
    # Hit, repeat of the same box, miss, hit: precision 1 and 2/4 over three boxes.
    dets = found(spark, [(1, 7, "a", 0, 1, .9, .2, .2, .2, .2), (1, 7, "a", 1, 1, .8, .21, .2, .2, .2), (1, 7, "a", 2, 1, .7, .9, .1, .1, .1),
                         (2, 7, "b", 0, 1, .6, .5, .5, .2, .2)])
    scored = spark.createDataFrame([(7, "a"), (7, "b"), (8, "b")], "run_id long, image_name string")
    got = {(r.run_id, r.category_label): tuple(r)[2:] for r in D.average_precision(dets, annotated, scored).collect()}
    assert got == {(7, 1): (3, 4, 2, pytest.approx(.5)), (7, 2): (1, 0, 0, 0.0), (8, 1): (1, 0, 0, 0.0), (8, 2): (1, 0, 0, 0.0)}


def test_votes_on_annotations(spark, annotated):
    dets = found(spark, [(1, 7, "b", 0, 1, .9, .5, .5, .2, .2), (1, 7, "b", 1, 3, .9, .5, .5, .2, .2), (2, 8, "b", 0, 3, .9, .5, .5, .2, .2)])
    scored = spark.createDataFrame([(7, "b"), (8, "b"), (9, "b")], "run_id long, image_name string")
    got = {(r.image_name, r.object_idx): tuple(r)[2:] for r in D.annotation_votes(dets, annotated, scored).collect()}
    assert got == {("b", 0): (1, 3, 1, 1, 1), ("b", 2): (2, 3, 0, 0, 3)}


def test_readers_keep_the_last_complete_version(spark, tmp_path):
    folder = str(tmp_path / "boxes")
    with pytest.raises(ValueError):
        refresh.read_published(spark, folder)
    refresh.publish(spark, folder, spark.range(3))
    spark.range(9).write.parquet(f"{folder}/run-stopped/boxes")       # written, never finished
    assert refresh.read_published(spark, folder).count() == 3
    refresh.publish(spark, folder, spark.range(5))
    assert refresh.read_published(spark, folder).count() == 5
