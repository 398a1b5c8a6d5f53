"""Model jobs: head logits against reference SQL, the fitted head's loss law, gradient and loss checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from table_checks import assert_same, latest_run
from detectframe.functions import head as H
from detectframe.operators import loss as L
from detectframe.operators import models as M
from detectframe.operators.images import standardize_images
from detectframe.plans import models as P


def test_apply_head_matches_sql(spark, sf001):
    assert_same(P.apply_head(spark, sf001), P.APPLY_HEAD_SQL, sf001)


def _toy(seed=1, n=6, A=3, C=4):
    rng = np.random.default_rng(seed)
    feats = rng.normal(size=(n, 9, 16))
    cells = [[(int(rng.integers(3)), int(rng.integers(3)), rng.uniform(.1, .9), rng.uniform(.1, .9),
               np.sqrt(rng.uniform(.05, .6)), np.sqrt(rng.uniform(.05, .6)), int(rng.integers(1, C + 1)))]
             for _ in range(n)]
    for img in cells:   # put each center inside its own cell
        cy, cx, _, _, sw, sh, lab = img[0]
        img[0] = (cy, cx, (cx + .5) / 3, (cy + .4) / 3, sw, sh, lab)
    anchors = np.array([[.2, .3], [.5, .5], [.8, .7]])[:A]
    W = rng.normal(scale=.1, size=(16, A * (5 + C)))
    b = rng.normal(scale=.1, size=A * (5 + C))
    return feats, cells, anchors, W, b, C


def test_gradient_matches_finite_differences():
    feats, cells, anchors, W, b, C = _toy()
    _, dW, db = H.loss_and_grad(feats, cells, W, b, anchors, 3, C)
    rng = np.random.default_rng(5)
    for _ in range(12):
        i, j = rng.integers(W.shape[0]), rng.integers(W.shape[1])
        e = 1e-6
        Wp, Wm = W.copy(), W.copy()
        Wp[i, j] += e
        Wm[i, j] -= e
        num = (H.loss_and_grad(feats, cells, Wp, b, anchors, 3, C, False)[0]
               - H.loss_and_grad(feats, cells, Wm, b, anchors, 3, C, False)[0]) / (2 * e)
        assert dW[i, j] == pytest.approx(num, rel=1e-3, abs=1e-5)
    j = 4
    bp, bm = b.copy(), b.copy()
    bp[j] += 1e-6
    bm[j] -= 1e-6
    num = (H.loss_and_grad(feats, cells, W, bp, anchors, 3, C, False)[0]
           - H.loss_and_grad(feats, cells, W, bm, anchors, 3, C, False)[0]) / 2e-6
    assert db[j] == pytest.approx(num, rel=1e-3, abs=1e-5)


def test_tied_anchors_share_an_object_and_empty_images_count():
    """With zero weights both equal anchors predict the same box, so each bears half of its error."""
    anchors = np.array([[0.3, 0.3], [0.3, 0.3]])
    size = float(H.sqrt_size(np.zeros(1), np.array([0.3]))[0])
    cells = [[(0, 0, 0.5, 0.5, size + 0.1, size, 2)], []]
    loss, _, db = H.loss_and_grad(np.ones((2, 1, 1)), cells, np.zeros((1, 14)), np.zeros(14), anchors, 1, 2)
    no_object, confidence, category = 2 * 2 * 0.5 * 0.25, 2 * (0.25 - 0.5 * 0.25), 2 * (0.25 + 0.25)
    assert np.isclose(loss, no_object + confidence + category + 5 * 0.1 ** 2)
    assert np.allclose(db[:7], db[7:])


def test_numpy_loss_equals_spark_scoring(spark):
    feats, cells, anchors, W, b, C = _toy(n=4)
    A = anchors.shape[0]
    z = (feats @ W + b).astype(np.float32).astype(np.float64)
    want = H.loss_and_grad(feats, cells, W, b, anchors, 3, C, False)[0]
    rows = []
    for i in range(len(cells)):
        out = z[i].reshape(-1).astype(np.float32).tolist()
        cell_structs = [dict(zip(L.CELL_FIELDS, (c[0], c[1], float(c[2]), float(c[3]), float(c[4]), float(c[5]), c[6])))
                        for c in cells[i]]
        rows.append((i, 1, f"img{i}", 1, out, 3, A, 5 + C, C, anchors[:, 0].tolist(), anchors[:, 1].tolist(),
                     cell_structs))
    schema = ("output_id long, run_id long, image_name string, epoch int, output array<float>, grid int, "
              "n_anchors int, depth int, n_classes int, anchor_w array<double>, anchor_h array<double>, "
              "cells array<struct<cell_y:int,cell_x:int,center_x:double,center_y:double,sqrt_w:double,"
              "sqrt_h:double,category_label:int>>")
    df = spark.createDataFrame(rows, schema)
    got = L.output_losses(L.evaluate_outputs(df)).agg(F.sum("total_loss")).first()[0]
    assert got == pytest.approx(want, rel=1e-4)


def test_fit_head_lowers_the_loss(spark, sf001, tmp_path):
    out = str(tmp_path / "fit")
    weights = P.fit_head(spark, sf001, iterations=8, out_dir=out)
    rows = weights.collect()
    A, C = 3, 50
    W = np.zeros((16, A * (5 + C)))
    b = np.zeros(A * (5 + C))
    for r in rows:
        if r.row_idx < 0:
            b[r.col_idx] = r.weight
        else:
            W[r.row_idx, r.col_idx] = r.weight
    run_dir = latest_run(out)
    train = spark.read.parquet(run_dir + "/train")
    run = P.run_row(spark, sf001)
    anchors = P.run_anchors(spark, sf001, run)
    fitted = M.loss_and_gradient(train, W, b, anchors, C, want_grad=False)[0]
    zero = M.loss_and_gradient(train, np.zeros_like(W), np.zeros_like(b), anchors, C, want_grad=False)[0]
    assert fitted < zero
    report = sorted(tuple(r) for r in spark.read.parquet(run_dir + "/report").collect())
    assert fitted < report[0][1] and len(report) == 9
    assert all(r[2] is not None for r in report)


def test_extract_features(spark, sf001):
    rows = P.extract_features(spark, sf001).collect()
    assert rows and all(list(r.shape) == [3, 3, 16] and len(r["values"]) == 144 for r in rows)


def corner_model():
    """A loader of a model that returns each photo's first pixel and its mean."""
    def load():
        return lambda photos: np.concatenate([photos[:, 0, 0].astype(float), photos.mean(axis=(1, 2, 3))[:, None]], axis=1)
    return load


@pytest.fixture
def photos(spark):
    # Made-up photos: color, gray, one with an alpha channel, one cut short, one without pixels.
    rng = np.random.default_rng(8)
    pixels = {c: rng.integers(0, 256, (6, 6, c), dtype=np.uint8) for c in (3, 1, 4)}
    rows = [(f"img/{c}.jpg", 6, 6, c, bytearray(p.tobytes())) for c, p in pixels.items()]
    rows += [("img/short.jpg", 6, 6, 3, bytearray(b"abc")), ("img/none.jpg", None, None, None, None)]
    return pixels, spark.createDataFrame(rows, "image_path string, height int, width int, n_channels int, data binary")


def test_features_come_from_the_given_model(photos):
    pixels, table = photos
    got = {r.image_name: r["values"] for r in M.extract_features(table.withColumnRenamed("image_path", "image_name"), "corner", corner_model()).collect()}
    assert got.keys() == {"img/3.jpg", "img/1.jpg"}
    assert got["img/3.jpg"] == pytest.approx([*pixels[3][0, 0], pixels[3].mean()], rel=1e-5)
    assert got["img/1.jpg"] == pytest.approx([*[pixels[1][0, 0, 0]] * 3, pixels[1].mean()], rel=1e-5)


def test_photos_are_squared_in_the_step_that_runs_the_model(photos):
    images = photos[1].withColumnRenamed("image_path", "image_name")
    features = lambda table, **options: {r.image_name: r["values"] for r in M.extract_features(table, "corner", corner_model(), **options).collect()}
    got = features(images, target=4)
    assert got.keys() == {"img/3.jpg", "img/1.jpg"} and got == features(standardize_images(images, 4))


def test_default_detector_sees_mean_colors():
    photo = np.zeros((1, 608, 608, 3), np.uint8)
    photo[0, :32, 32:64] = (255, 0, 51)
    output = M.load_color_detector()(photo).reshape(19, 19, 275)
    j = 17
    assert output[0, 1, j] == pytest.approx(((j * 3) % 11 - 5) / 10 + .2 * ((14 + j * 3) % 11 - 5) / 10)
    assert not output[1, 1].any()


class OneBatch:
    """Stands for a table that reaches its task in a single batch, and keeps what the task makes of it."""

    def __init__(self, batch):
        self.batch = batch

    def select(self, *_):
        return self

    agg = select

    def mapInArrow(self, run, _):
        self.made = list(run(iter([self.batch])))
        return self

    def first(self):
        return Row(**{c: self.made[0].column(c)[0].as_py() for c in ("loss", "n")})


def test_head_works_on_few_images_at_a_time(spark, monkeypatch):
    n = 3 * M.HEAD_ROWS + 1
    values = pa.array(np.ones((n, 144), np.float32).tolist(), pa.list_(pa.float32()))
    W, b = H.default_weights(16, 55)
    made = M.apply_head(OneBatch(pa.RecordBatch.from_arrays([pa.array(map(str, range(n))), values], names=["image_name", "values"])), W, b, 1, 50).made
    assert sum(x.num_rows for x in made) == 9 * n and max(x.num_rows for x in made) == 9 * M.HEAD_ROWS

    sizes = []
    monkeypatch.setattr(M.H, "loss_and_grad", lambda feats, *_: (sizes.append(len(feats)) or float(len(feats)), None, None))
    cell = {"cell_y": 0, "cell_x": 0, "center_x": .1, "center_y": .1, "sqrt_w": .5, "sqrt_h": .5, "category_label": 1}
    table = OneBatch(pa.RecordBatch.from_arrays([values, pa.array([[cell]] * n)], names=["values", "cells"]))
    assert M.loss_and_gradient(table, W, b, np.ones((1, 2)), 50, want_grad=False)[:2] == (n, n)
    assert max(sizes) == M.HEAD_ROWS
