"""Target jobs against their reference SQL, and hand-computed grid cases."""

from __future__ import annotations

import pytest
from detectframe.operators import targets as TG


def _objs(spark, rows):
    return spark.createDataFrame(rows, "image_name string, object_idx int, category_label int, "
                                       "center_x double, center_y double, width_x double, width_y double")


def test_off_diagonal_cell_on_non_square_grid(spark):
    df = _objs(spark, [("a", 0, 1, 0.1, 0.9, 0.2, 0.2)])
    r = TG.assign_grid_cells(df, 4, 8).first()
    assert (r.cell_y, r.cell_x) == (3, 0)


def test_ground_truth_cells_and_vectors(spark):
    # 13 x 13 grid, 5 classes: cells and hot channels of hand-made objects.
    df = _objs(spark, [("s0", 0, 1, .5, .5, .5, .5), ("s1", 0, 5, .25, .25, .2, .1),
                       ("s2", 0, 1, .5, .5, .5, .5), ("s2", 1, 2, .75, .75, .75, .75),
                       ("edge", 0, 3, 1.0, 1.0, .1, .1)])
    enc = {(r.image_name, r.cell_y, r.cell_x): r.vector
           for r in TG.encode_targets(TG.cell_targets(df, 13), 5).collect()}
    assert set(enc) == {("s0", 6, 6), ("s1", 3, 3), ("s2", 6, 6), ("s2", 9, 9), ("edge", 12, 12)}
    assert enc[("s1", 3, 3)][9] == 1.0 and enc[("s0", 6, 6)][5] == 1.0 and enc[("s2", 9, 9)][6] == 1.0
    assert enc[("s1", 3, 3)][:5] == pytest.approx([.25, .25, .2 ** .5, .1 ** .5, 1.0])


def test_last_object_wins_and_negatives_drop(spark):
    df = _objs(spark, [("a", 0, 1, .02, .02, .1, .1), ("a", 1, 2, .05, .05, .1, .1), ("a", 2, 3, -.1, .5, .1, .1)])
    t = TG.cell_targets(df, 9).collect()
    assert [(r.object_idx, r.category_label) for r in t] == [(1, 2)]


def test_sparse_equals_dense_nonzeros(spark):
    df = _objs(spark, [("s2", 0, 1, .5, .5, .5, .5), ("s2", 1, 2, .75, .75, .75, .75)])
    enc = TG.encode_targets(TG.cell_targets(df, 9), 50)
    dense = TG.densify_targets(enc, 9, 9, 5, 50).first()
    nz = {i: v for i, v in enumerate(dense.tensor) if v != 0}
    sp = {r.flat_index: r.value for r in TG.sparse_targets(enc, 9, 5, 50).collect()}
    assert set(nz) == set(sp)
    assert all(abs(nz[i] - sp[i]) < 1e-6 for i in nz)
    assert dense.n_values == 9 * 9 * 5 * 55 and dense.n_nonzero == len(sp)


def test_explode_objects_round_trip(spark):
    flat = spark.createDataFrame([("a", [1.0, .5, .5, .2, .2, 2.0, .1, .1, .1, .1]), ("empty", [])],
                                 "image_name string, objects array<double>")
    rows = TG.explode_objects(flat).orderBy("object_idx").collect()
    assert [(r.object_idx, r.category_label, r.center_x) for r in rows] == [(0, 1, .5), (1, 2, .1)]
    bad = spark.createDataFrame([("b", [1.0, 2.0])], "image_name string, objects array<double>")
    with pytest.raises(Exception):
        TG.explode_objects(bad).collect()
