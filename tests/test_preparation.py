"""Preparation jobs against their reference SQL, plus hand-computed box cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, latest_run
from detectframe.operators import annotations as A
from detectframe.operators import boxes as B
from detectframe.plans import preparation as P

CASES = [
    ("prepared_boxes", P.prepared_boxes, P.PREPARED_BOXES_SQL),
    ("join_annotations", P.join_annotations, P.JOIN_ANNOTATIONS_SQL),
    ("category_counts", P.category_counts, P.CATEGORY_COUNTS_SQL),
    ("keep_top_categories", P.keep_top_categories, P.KEEP_TOP_CATEGORIES_SQL),
    ("category_box_stats", P.category_box_stats, P.CATEGORY_BOX_STATS_SQL),
    ("box_quality_report", P.box_quality_report, P.BOX_QUALITY_REPORT_SQL),
    ("normalize_image_keys", P.normalize_image_keys, P.NORMALIZE_IMAGE_KEYS_SQL),
    ("catalog_photos", P.catalog_photos, P.CATALOG_PHOTOS_SQL),
    ("validate_annotations", P.validate_annotations, P.VALIDATE_ANNOTATIONS_SQL),
    ("letterbox_boxes", P.letterbox_boxes, P.LETTERBOX_BOXES_SQL),
    ("corners_to_center", P.corners_to_center, P.CORNERS_TO_CENTER_SQL),
    ("center_to_corners", P.center_to_corners, P.CENTER_TO_CORNERS_SQL),
    ("box_iou", P.box_iou, P.BOX_IOU_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_flagship_figures(spark, sf0001):
    rows = {r.category_label: r for r in P.category_box_stats(spark, sf0001).collect()}
    assert len(rows) > 0
    assert all(r.n_boxes > 0 for r in rows.values())


def test_letterbox_cases(spark):
    # A 300 x 400 photo with box (50, 70, 250, 300) under six targets.
    photos = spark.createDataFrame([("p", 300, 400)], "image_path string, height int, width int")
    boxes = spark.createDataFrame([("p", 50, 70, 250, 300, 1)],
                                  "image_name string, x_1 int, y_1 int, x_2 int, y_2 int, line_no long")
    cases = {(300, 400): (50, 70, 250, 300), (600, 800): (100, 140, 500, 600),
             (300, 300): (0, 70, 200, 300), (300, 500): (100, 70, 300, 300),
             (600, 600): (0, 140, 400, 600), (600, 1000): (200, 140, 600, 600)}
    for (th, tw), want in cases.items():
        r = B.letterbox_boxes(boxes, photos, th, tw).first()
        assert (r.x_1, r.y_1, r.x_2, r.y_2) == pytest.approx(want, abs=1e-9)
    c = B.corners_to_center(boxes, photos).first()
    assert (c.center_x, c.center_y, c.width_x, c.width_y) == pytest.approx(
        (150 / 400, 185 / 300, 200 / 400, 230 / 300), abs=1e-8)


def test_object_idx_orders_by_category_then_box_line(spark):
    # Two raw names with the same key, two boxes each: object_idx follows
    # category line first, box line second, across both names.
    cats = spark.createDataFrame(
        [("img/a/x.jpg", 1, 10), ("img/a/x.png", 2, 5), ("img/a/x.jpg", 3, 20), ("img/a/x.jpg", 0, 1)],
        "image_name string, category_label int, line_no long")
    boxes = spark.createDataFrame(
        [("img/a/x.jpg", 1, 1, 5, 5, 7), ("img/a/x.jpg", 2, 2, 6, 6, 3),
         ("img/a/x.png", 0, 0, 4, 4, 9), ("img/a/x.png", None, 0, 4, 4, 2)],
        "image_name string, x_1 int, y_1 int, x_2 int, y_2 int, line_no long")
    photos = spark.createDataFrame([("img/a/x.jpg", 10, 10), ("img/a/x.png", 10, 10)],
                                   "image_path string, height int, width int")
    rows = (A.prepare_boxes(cats, boxes, photos, keep_lines=True)
            .orderBy("object_idx").select("image_name", "object_idx", "category_line_no", "box_line_no")
            .collect())
    assert [tuple(r) for r in rows] == [("/a/x", 0, 5, 9), ("/a/x", 1, 10, 3), ("/a/x", 2, 10, 7),
                                        ("/a/x", 3, 20, 3), ("/a/x", 4, 20, 7)]


def test_key_normalization(spark):
    df = spark.createDataFrame([("img/a/b.v2.jpg",), ("img/a b/c.jpg",), ("noslash.jpg",),
                                ("img/a/.hidden",), ("img/a/plain",), ("x/y/z.",)], "p string")
    from detectframe.functions.keys import normalize_key
    got = [r[0] for r in df.select(normalize_key("p")).collect()]
    assert got == ["/a/b.v2", "/a b/c", "noslash", "/a/.hidden", "/a/plain", "/y/z"]


def test_object_idx_independent_of_partitioning(spark, sf001):
    from detectframe.sources.tables import Tables
    t = Tables(spark, sf001)
    a = A.prepare_boxes(t.category_list, t.box_list, t.photo_files)
    b = A.prepare_boxes(t.category_list.repartition(5).orderBy(F.rand(1)),
                        t.box_list.repartition(3), t.photo_files)
    assert sorted(a.collect()) == sorted(b.collect())


def test_prepare_dataset_writes_and_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "prep")
    P.prepare_dataset(spark, sf001, out_dir=out)
    again = P.prepare_dataset(spark, sf001, out_dir=out)
    assert_same(again, P.PREPARE_DATASET_SQL, sf001)
    run = latest_run(out)
    q = spark.read.parquet(run + "/quarantine")
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "bad_label", "missing_corner", "missing_photo", "undecodable_photo"}
    imgs = spark.read.parquet(run + "/images").collect()
    assert imgs and all((r.height, r.width) == (608, 608) for r in imgs)
