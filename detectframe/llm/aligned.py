"""Repeated windows among aligned strings, built column by column.

The strings of a group stand above each other.  Each round adds one symbol to every string and keeps the
strings sorted by what they have read so far, last symbol first: a Burrows-Wheeler transform by position.
Beside the order stands where each string's agreement with its neighbour begins.  A string agrees with a
neighbour for at least as long as with any other, so neighbours tell which windows are repeated.  A round
costs a few operations on one number per string, and the text is read front to back once.
"""

from __future__ import annotations

import numpy as np


def repeated_starts(text: np.ndarray, offsets: np.ndarray, shift: np.ndarray, group: np.ndarray, window: int) -> np.ndarray:
    """Which places of ``text`` start a window that another string of the group holds in the same columns.

    String i is text[offsets[i]:offsets[i+1]]; its place ``shift[i]`` stands in column 0.
    """
    found = np.zeros(len(text), bool)
    enter, leave = -shift, np.diff(offsets) - shift
    origin = offsets[:-1] + shift                                  # where column 0 is in text
    by_start = np.argsort(enter, kind="stable")
    starts = enter[by_start]
    order, agreed = np.zeros(0, np.int64), np.zeros(0, np.int64)   # agreed: first column of agreement with the string before
    for column in range(int(enter.min(initial=0)), int(leave.max(initial=0))):
        stay = leave[order] > column
        if not stay.all():
            kept = np.flatnonzero(stay)
            if len(kept):
                agreed = np.maximum.reduceat(agreed[: kept[-1] + 1], np.concatenate([[0], kept[:-1] + 1]))
            order, agreed = order[kept], agreed[: len(kept)]
        a, b = np.searchsorted(starts, (column, column + 1))
        known = len(order)
        order = np.concatenate([order, by_start[a:b]])
        agreed = np.concatenate([agreed, np.full(b - a, column)])
        if not len(order):
            continue
        key = group[order] << 8 | text[origin[order] + column]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        new = np.full(len(order), column + 1)
        same = np.flatnonzero(key[1:] == key[:-1]) + 1
        before, after = moved[same - 1], moved[same]
        new[same] = np.where(after >= known, column, agreed[after])
        apart = (after < known) & (after > before + 1)             # others stood between: the latest start counts
        if apart.any():
            ranges = np.stack([before[apart] + 1, after[apart] + 1], axis=1).reshape(-1)
            new[same[apart]] = np.maximum.reduceat(np.append(agreed, 0), ranges)[::2]
        order, agreed = order[moved], new
        long = np.flatnonzero(column + 1 - agreed >= window)
        if len(long):
            found[origin[order[np.concatenate([long, long - 1])]] + column + 1 - window] = True
    return found
