"""Image jobs against brute-force NumPy versions and the shape cases of the resize steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from detectframe.operators import images as I


def _photos(sf_dir):
    return pq.read_table(f"{sf_dir}/photo_pixels.parquet").to_pylist()


def _key(p):
    head = p[p.index("/"):] if "/" in p else p
    seg = head.rsplit("/", 1)[-1]
    dot = seg.rfind(".")
    return head[: len(head) - len(seg) + dot] if dot > 0 else head


def _img(r):
    return np.frombuffer(r["data"], np.uint8).reshape(r["height"], r["width"], r["n_channels"])


def _brute_bilinear(img, oh, ow):
    """Direct per-pixel bilinear sampling with zeros outside, for comparison."""
    h, w, c = img.shape
    out = np.zeros((oh, ow, c))
    def px(y, x):
        return img[y, x].astype(float) if 0 <= y < h and 0 <= x < w else np.zeros(c)
    for i in range(oh):
        sy = (i + 0.5) * h / oh - 0.5
        y0 = int(np.floor(sy)); fy = sy - y0
        for j in range(ow):
            sx = (j + 0.5) * w / ow - 0.5
            x0 = int(np.floor(sx)); fx = sx - x0
            out[i, j] = ((1 - fy) * ((1 - fx) * px(y0, x0) + fx * px(y0, x0 + 1))
                         + fy * ((1 - fx) * px(y0 + 1, x0) + fx * px(y0 + 1, x0 + 1)))
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def test_large_batches_leave_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"n": list(range(20))})
    got = list(I.pieces(iter([batch]), 8))
    assert [b.num_rows for b in got] == [8, 8, 4] and [x for b in got for x in b.column("n").to_pylist()] == list(range(20))


def test_image_tables_are_stored_in_files_of_few_images(spark, tmp_path):
    images = spark.range(100).coalesce(1).selectExpr("string(id) AS image_name", "1 AS height", "1 AS width", "1 AS n_channels", "X'07' AS data")
    I.write_image_table(images, str(tmp_path / "images"))
    stored = I.read_image_table(spark, str(tmp_path / "images"))
    assert stored.count() == 100
    assert max(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) <= I.FILE_IMAGES


def test_images_are_made_few_at_a_time_while_they_are_stored(spark, tmp_path):
    def batch_sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"image_name": b.column("image_name"), "height": pa.array([b.num_rows] * b.num_rows, pa.int32())})
    before = spark.conf.get(I.BATCH_ROWS)
    images = spark.range(100).coalesce(1).selectExpr("string(id) AS image_name").mapInArrow(batch_sizes, "image_name string, height int")
    I.write_image_table(images, str(tmp_path / "images"))
    stored = spark.read.parquet(str(tmp_path / "images")).collect()
    assert len(stored) == 100 and max(r.height for r in stored) <= I.FILE_IMAGES
    assert spark.conf.get(I.BATCH_ROWS) == before
