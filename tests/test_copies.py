"""Near-equal photos against a comparison of all pairs, and the split that keeps them together."""

from __future__ import annotations

import numpy as np
import pytest

from detectframe.operators import copies as C
from detectframe.operators.groups import linked_groups
from detectframe.plans import catalog as P

SCHEMA = "image_path string, height int, width int, n_channels int, data binary"


def roots(links, nodes):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def partition(pairs):
    groups = {}
    for node, root in pairs:
        groups.setdefault(root, set()).add(node)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)],
    [(0, i) for i in range(1, 40)] + [(50 + i, 51 + i) for i in range(0, 20, 2)],
    [(3, 3)],
], ids=["chain", "hub", "none"])
def test_linked_groups(spark, links):
    got = partition((r.node, r.root) for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    real = [x for x in links if x[0] != x[1]]
    assert got == partition(roots(real, {n for x in real for n in x}).items())


def made_photos(rng, n):
    """Smooth random pictures, as area means."""
    coarse = rng.uniform(40, 215, (n, 4, 4))
    return np.kron(coarse, np.ones((4, 4))).reshape(n, -1)


@pytest.mark.parametrize("block", [7, 2000])
def test_links_match_all_pairs(spark, block):
    """Chains of small changes, photos right at the limit, and a crowd in one cell."""
    rng = np.random.default_rng(3)
    base = made_photos(rng, 25)
    rows = [*base, *(b + rng.normal(0, s, 256) for b in base[:15] for s in (1, 4, 6, 8)), *(base[0] + d for d in (4.9, 5.1, 9.8, -5)),
            *(128 + rng.normal(0, 4.4, (60, 256)))]
    means = np.rint(np.clip(rows, 0, 255) * C.UNIT).astype(np.uint16)
    placed = [C.cells(m) for m in means]
    prints = spark.createDataFrame([(f"{i:04}", m.tobytes(), home, near) for i, (m, (home, near)) in enumerate(zip(means, placed))],
                                   "node string, means binary, home long, near array<long>")
    got = [(r.a, r.b) for r in C.near_links(prints, block).collect()]
    names = [f"{i:04}" for i in range(len(means))]
    near = np.abs(means[:, None].astype(int) - means.astype(int)).mean(2) <= C.MAX_DIFFERENCE * C.UNIT
    wanted = [(names[i], names[j]) for i, j in zip(*np.nonzero(near)) if i < j]
    assert 50 < len(wanted)
    assert partition(roots(got, names).items()) == partition(roots(wanted, names).items())
    assert {tuple(sorted(x)) for x in got if x[0] != x[1]} != set()


def test_copies_share_a_split(spark):
    """Made-up photos: resized and brighter copies, unusable rows, and paths whose key has no split."""
    rng = np.random.default_rng(5)
    smooth = lambda: np.kron(rng.integers(0, 250, (6, 5, 3)), np.ones((20, 20, 1))).astype(np.uint8)
    row = lambda path, a: (path, a.shape[0], a.shape[1], a.shape[2], a.tobytes())
    a, b, c = smooth(), smooth(), smooth()
    photos = [row("img/A/3.jpg", a), row("img/A/1.jpg", a[::2, ::2]), row("img/B/2.jpg", np.minimum(a.astype(int) + 3, 255).astype(np.uint8)),
              row("img/B/5.jpg", b), row("img/B/6.jpg", c), ("img/C/1.jpg", 10, 10, 3, b"short"), ("img/C/2.jpg", 0, 0, 3, b""), ("img/C/3.jpg", None, 1, 1, None)]
    split = spark.createDataFrame([("/A/3", "test"), ("/B/2", "train"), ("/B/5", "valid")], "image_name string, split string")
    df = spark.createDataFrame(photos, SCHEMA)
    got = {r.image_path: (r.group_id, r.split) for r in C.copy_safe_split(df, split).collect()}
    assert got == {**dict.fromkeys(("img/A/3.jpg", "img/A/1.jpg", "img/B/2.jpg"), ("img/A/1.jpg", "test")),
                   "img/B/5.jpg": ("img/B/5.jpg", "valid"), "img/B/6.jpg": ("img/B/6.jpg", None)}
    assert C.copy_safe_split(df.limit(0), split).count() == 0


def test_stored_photos(spark, sf0001):
    rows = P.copy_safe_split(spark, sf0001).collect()
    assert len({r.image_path for r in rows}) == len(rows) > 0
    assert all(len({r.split for r in rows if r.group_id == g}) == 1 for g in {r.group_id for r in rows})
