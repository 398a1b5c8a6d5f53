"""Activation and decoding expressions for detector logits.

All stay JVM-side (built-in expressions and higher-order array functions), so
they run inside whole-stage code generation or Spark's interpreted array
evaluation, never in a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size decoder constants: variance of the prior around the anchor, the logistic
# approximation factor of the normal CDF, and the half-width of the window.
SIZE_VARIANCE = 0.16
LOGISTIC_CDF_FACTOR = 1.702
SIZE_WINDOW = 0.1


def sigmoid(t: Column) -> Column:
    """1 / (1 + exp(-t)) without overflow, as ``exp(-max(-t, 0)) / (1 + exp(-|t|))``.

    Only exponentials of non-positive values are taken, and ``t`` is referenced
    twice without a branch, which keeps nested decoding expressions small.
    """
    t = t.cast("double")
    return F.exp(-F.greatest(-t, F.lit(0.0))) / (F.lit(1.0) + F.exp(-F.abs(t)))


def softmax(logits: Column) -> Column:
    """Stable softmax of an array: exp(l - max) / sum, in logit order."""
    m = F.array_max(logits).cast("double")
    shifted = F.transform(logits, lambda x: F.exp(x.cast("double") - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def decode_center(t: Column, cell: Column, grid: Column) -> Column:
    """Fractional center inside its cell: (sigmoid(t) + cell) / G."""
    return (sigmoid(t) + cell.cast("double")) / grid.cast("double")


def size_window(s: Column, prior: Column) -> tuple[Column, Column]:
    """The window [s - 0.1, s + 0.1] clipped to [0, 1], shifted by the anchor size: ``(hi, lo)``."""
    p = prior.cast("double")
    return (F.least(s + F.lit(SIZE_WINDOW), F.lit(1.0)) - p,
            F.greatest(s - F.lit(SIZE_WINDOW), F.lit(0.0)) - p)


def size_mean(hi: Column, lo: Column, prior: Column) -> Column:
    """Truncated-normal mean approximation of a box size around an anchor size ``p``.

    A normal with variance 0.16 around ``p`` is truncated to the window
    ``[lo, hi]`` (relative to ``p``); its normal CDF is approximated by a
    logistic.  Not clipped: the result can leave [0, 1].  Pass materialized
    ``hi`` and ``lo`` (each is used twice).
    """
    p = prior.cast("double")
    k = F.lit(LOGISTIC_CDF_FACTOR / math.sqrt(SIZE_VARIANCE))
    z = sigmoid(k * hi) - sigmoid(k * lo)
    spread = F.lit(math.sqrt(SIZE_VARIANCE / (2.0 * math.pi)))
    two_v = F.lit(2.0) * F.lit(SIZE_VARIANCE)
    return p + spread * (F.exp(-(lo * lo) / two_v) - F.exp(-(hi * hi) / two_v)) / z


def clip_unit(raw: Column) -> Column:
    """Clip to [0, 1], keeping NaN (``least``/``greatest`` would turn NaN into 1)."""
    return F.when(F.isnan(raw), raw).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))


def decode_size_raw(t: Column, prior: Column) -> Column:
    """Unclipped decoded size of logit ``t`` around anchor size ``prior`` (one expression)."""
    hi, lo = size_window(sigmoid(t), prior)
    return size_mean(hi, lo, prior)


def decode_size(t: Column, prior: Column) -> Column:
    """Decoded size clipped to [0, 1]."""
    return clip_unit(decode_size_raw(t, prior))


def decode_sqrt_size(t: Column, prior: Column) -> Column:
    """Square root of the clipped decoded size, as the loss compares sizes."""
    return F.sqrt(decode_size(t, prior))
