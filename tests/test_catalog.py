"""Catalog jobs against their reference SQL, and split laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same
from detectframe.plans import catalog as P

CASES = [
    ("limit_rows", P.limit_rows, P.LIMIT_ROWS_SQL),
    ("subset_by_keys", P.subset_by_keys, P.SUBSET_BY_KEYS_SQL),
    ("assign_batches", P.assign_batches, P.ASSIGN_BATCHES_SQL),
    ("union_catalogs", P.union_catalogs, P.UNION_CATALOGS_SQL),
    ("stratified_split", P.stratified_split, P.STRATIFIED_SPLIT_SQL),
    ("split_summary", P.split_summary, P.SPLIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_positions_cross_buckets(spark):
    # Sparse keys spread over many buckets still get dense 0-based positions.
    from detectframe.operators.ordering import global_position
    df = spark.range(0, 300).select((F.col("id") * 1000 + 7).alias("line_no"))
    got = sorted((r.line_no, r.position) for r in global_position(df, "line_no", width=1024).collect())
    assert [p for _, p in got] == list(range(300))


def test_positions_with_odd_groups_move_rows_once(spark):
    """Made-up rows: a NULL group, rows that come twice, and a group that reaches over several buckets."""
    from detectframe.operators.ordering import dense_position, range_bucket
    rows = [(g, k, f"row {k}") for g, keys in {None: [5, 9, 40], "a": [3, 3, 7], "b": range(0, 90, 3), "c": [64]}.items() for k in keys]
    df = spark.createDataFrame(rows, "name string, line long, payload string").repartition(3)
    plain = dense_position(df, ["name"], ["line"], range_bucket("line", 16))
    assert plain.columns == ["name", "line", "payload", "position"]
    # One shuffle for the rows and three for their counts.
    assert plain._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    for weight in (1, 4):
        sized = dense_position(df, ["name"], ["line"], range_bucket("line", 16), group_size_col="n", weight=F.lit(weight))
        for name in (None, "a", "b", "c"):
            lines = sorted(k for g, k, _ in rows if g == name)
            want = [(k, f"row {k}", len(lines) * weight, i * weight) for i, k in enumerate(lines)]
            assert sorted(tuple(r)[1:] for r in sized.where(F.col("name").eqNullSafe(F.lit(name))).collect()) == want
    assert sorted(map(str, plain.collect())) == sorted(map(str, dense_position(df, ["name"], ["line"], range_bucket("line", 16), group_size_col="n").drop("n").collect()))


def test_sorted_position_with_shared_prefixes(spark):
    from detectframe.operators.ordering import sorted_position
    # Made-up names: most share one long prefix, as a single huge folder would.
    names = [f"/a_very_long_folder_name_shared_by_most_images/img_{i:05d}" for i in range(500)]
    names += [f"/b/img_{i:03d}" for i in range(37)]
    rows = [(("train" if i % 3 else "valid"), n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "split string, image_name string").repartition(7)
    got = sorted_position(df, ["split"], ["image_name"], "p", n_ranges=5).collect()
    for split in ("train", "valid"):
        mine = sorted((r.image_name, r.p) for r in got if r.split == split)
        assert [p for _, p in mine] == list(range(len(mine)))


def test_sorted_position_leaves_numbered_rows_in_place(spark):
    """Made-up rows: a NULL group, a group over several ranges, and rows that come twice."""
    from detectframe.operators.ordering import sorted_position
    rows = [(g, k) for g, keys in {None: [2, 2, 9], "a": range(60), "b": [7]}.items() for k in keys]
    numbered = sorted_position(spark.createDataFrame(rows, "name string, k int").repartition(4), ["name"], ["k"], "p", n_ranges=6)
    assert numbered.columns == ["name", "k", "p"]
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    found = [tuple(r) for r in numbered.collect()]
    for name in (None, "a", "b"):
        assert sorted(r[1:] for r in found if r[0] == name) == [(k, i) for i, k in enumerate(sorted(k for g, k in rows if g == name))]
