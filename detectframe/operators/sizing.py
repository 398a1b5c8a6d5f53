"""Join helpers that broadcast a side only behind a checked size.

A broadcast copies the small side to every executor, so its size must have a
proven bound.  ``broadcast_if_small`` counts the candidate side first (one
cheap job over an already small table) and broadcasts it only under the given
row limit; above it, the plain DataFrame is returned and Spark plans a shuffle
join (with adaptive skew splitting of hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limits for sides that are broadcast when small.
MAX_BROADCAST_RUNS = 100_000          # run layouts (a few hundred bytes each)
MAX_BROADCAST_IMAGE_ROWS = 500_000    # per-image truth rows (a few hundred bytes each)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
