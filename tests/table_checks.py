"""What several test modules share: the test tables' folder, and comparison with SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import pytest

TABLES = ["category_list", "box_list", "photo_files", "photo_pixels", "features", "runs",
          "train_log", "raw_outputs", "anchor_files", "list_files", "round_runs", "round_outputs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of(df):
    cols = df.columns
    return cols, [tuple(r[c] for c in cols) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, places: int = 6, rel: float = 1e-9):
    """The Spark result equals the SQL result run in DuckDB, as a multiset of rows."""
    cols, got = rows_of(df)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = res.fetchall()
    assert [c.lower() for c in names] == [c.lower() for c in cols], (names, cols)
    g = sorted(got, key=lambda r: _key(_norm(r, places)))
    w = sorted(want, key=lambda r: _key(_norm(r, places)))
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, places)]
    assert not bad, bad[:5]


def _close(a, b, places: int = 6) -> bool:
    """Equal values, floats within 10**-places absolute or 1e-9 relative, NaN equal to NaN."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10 ** -places)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, places) for x, y in zip(a, b))
    if hasattr(a, "asDict"):
        a = tuple(a)
    if isinstance(b, dict):
        b = tuple(b.values())
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, places) for x, y in zip(a, b))
    return a == b


def latest_run(folder: str) -> str:
    """The newest run folder a job wrote under ``folder``."""
    import glob
    runs = sorted(glob.glob(os.path.join(folder, "run-*")))
    assert runs, folder
    return runs[-1]
