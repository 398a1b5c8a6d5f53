"""Delivery ingestion and training monitor: batch jobs against reference SQL, streams against batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from table_checks import rows_of
from detectframe.sources.tables import LIST_FILES


def _sorted(df):
    return sorted(rows_of(df)[1], key=repr)


def _deliveries(spark):
    t1, t2, t3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    # Made-up deliveries: a correction, an older delivery arriving last, junk lines, CRLF endings.
    rows = [
        ("c_new.txt", "category", t2, "2\nimage_name category_label\nimg/a/x.jpg   7\nimg/a/x.jpg 8\n"),
        ("b_new.txt", "bbox", t2, "9\r\nhdr\r\nimg/a/x.jpg 001 002 030 040\r\nimg/a/x.jpg 001 002 030 040\r\n"
                                  "img/a/y.jpg 1 2 3\r\nimg/a/y.jpg -1 2 3 4\r\n\r\n"),
        ("c_old.txt", "category", t1, "1\nh\nimg/a/x.jpg 3\nimg/a/z.jpg 99\nimg/a/z.jpg five\n"),
        ("b_old.txt", "bbox", t1, "1\nh\nimg/a/x.jpg 5 5 9 9\nimg/a/w.jpg 0 0 10 10\n"),
        ("c_late.txt", "category", t3, "1\nh\nimg/a/w.jpg 12\n"),
    ]
    return spark.createDataFrame(rows, LIST_FILES)


def test_stream_equals_batch_in_any_arrival_order(spark, tmp_path):
    files = _deliveries(spark)
    cats = spark.createDataFrame([("img/a/x.jpg", 1, 1), ("img/a/q.jpg", 4, 2), ("img/a/q.jpg", 5, 3)],
                                 "image_name string, category_label int, line_no long")
    boxes = spark.createDataFrame([("img/a/q.jpg", 1, 1, 2, 2, 1), ("img/a/q.jpg", 1, 1, 2, 2, 2)],
                                  "image_name string, x_1 int, y_1 int, x_2 int, y_2 int, line_no long")
    from detectframe.operators import ingest as IG
    from detectframe.streaming import deliveries as SD
    want = _sorted(IG.ingest(files, cats, boxes).select(*IG.CATALOG_COLUMNS))
    got = dict((r[0], r[1:]) for r in want)
    assert got["img/a/x.jpg"] == (8, 1, 2, 30, 40)
    assert sum(1 for r in want if r[0] == "img/a/q.jpg") == 2
    src = str(tmp_path / "src")
    order = [2, 0, 4, 1, 3]
    rows = files.collect()
    for i, k in enumerate(order):
        spark.createDataFrame([rows[k]], LIST_FILES).write.parquet(f"{src}/part{i}")
    root = str(tmp_path / "state")
    for attempt in range(2):   # the second run resumes from the checkpoint and changes nothing
        stream = spark.readStream.schema(LIST_FILES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        SD.start(spark, stream, cats, boxes, root).awaitTermination()
        assert _sorted(SD.read_catalog(spark, root)) == want
    q = SD.read_quarantine(spark, root)
    assert {r.reason for r in q.collect()} == {"wrong_field_count", "bad_coordinate", "bad_label"}


def test_stopped_batch_is_replayed_whole(spark, tmp_path):
    """A batch stopped halfway through its catalog write leaves rows behind; its replay must not build on them."""
    from detectframe.operators import ingest as IG
    from detectframe.streaming import deliveries as SD
    files = _deliveries(spark)
    cats = spark.createDataFrame([(f"img/a/p{i}.jpg", 1 + i % 50, i) for i in range(2000)] + [("img/a/x.jpg", 1, 5000)],
                                 "image_name string, category_label int, line_no long")
    boxes = spark.createDataFrame([("img/a/x.jpg", 1, 1, 2, 2, 1)], "image_name string, x_1 int, y_1 int, x_2 int, y_2 int, line_no long")
    root = str(tmp_path / "state")
    SD.initialize_catalog(spark, cats, boxes, root)
    SD._append_version(SD.current_catalog(spark, root).limit(3), f"{root}/catalog", SD.version_name(1))
    before = SD.read_catalog(spark, root).count()
    assert before == 2001
    SD.merge_batch(spark, files, 0, root)
    assert _sorted(SD.read_catalog(spark, root)) == _sorted(IG.ingest(files, cats, boxes).select(*IG.CATALOG_COLUMNS))


def test_small_deliveries_leave_the_stored_catalog_alone(spark, tmp_path):
    """Made-up deliveries to a larger catalog: it is stored again only once the changes have as many rows."""
    from detectframe.operators import ingest as IG
    from detectframe.streaming import deliveries as SD
    cats = spark.createDataFrame([(f"img/a/p{i}.jpg", 1, i) for i in range(20)], "image_name string, category_label int, line_no long")
    boxes = spark.createDataFrame([], "image_name string, x_1 int, y_1 int, x_2 int, y_2 int, line_no long")
    root = str(tmp_path / "state")
    SD.initialize_catalog(spark, cats, boxes, root)
    rows, versions = [], []
    for i in range(5):
        lines = "".join(f"img/a/p{k}.jpg {2 + i}\n" for k in range(i, i + 8))
        rows.append((f"c{i}.txt", "category", dt.datetime(2025, 1, 1 + i), "8\nh\n" + lines))
        SD.merge_batch(spark, spark.createDataFrame(rows[-1:], LIST_FILES), i, root)
        versions.append(spark.read.parquet(f"{root}/catalog").select("version").distinct().count())
        want = IG.ingest(spark.createDataFrame(rows, LIST_FILES), cats, boxes).select(*IG.CATALOG_COLUMNS)
        assert _sorted(SD.read_catalog(spark, root)) == _sorted(want)
    assert versions == [1, 1, 1, 2, 2]
