"""Box geometry as column expressions.

All arithmetic is in DOUBLE and keeps one fixed order of operations (divide
first, then combine), so results are reproducible across engines to the last
bit rather than only algebraically equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def letterbox_scale(height: Column, target_h: float) -> Column:
    """Scale factor that brings the photo height to ``target_h``."""
    return F.lit(float(target_h)) / _d(height)


def letterbox_offset(width: Column, scale: Column, target_w: float) -> Column:
    """Horizontal shift after scaling: half the width left over (negative when cropped)."""
    return (F.lit(float(target_w)) - _d(width) * scale) / F.lit(2.0)


def letterbox_x(x: Column, scale: Column, offset: Column) -> Column:
    return _d(x) * scale + offset


def letterbox_y(y: Column, scale: Column) -> Column:
    return _d(y) * scale


def corners_to_center(lo: Column, hi: Column, extent: Column | float) -> tuple[Column, Column]:
    """Pixel corners on one axis to (center, size) as fractions of ``extent``.

    Divides each corner first: ``f1 = lo/E, f2 = hi/E, center = (f1 + f2)/2,
    size = f2 - f1``.  Swapped corners give a negative size.
    """
    ext = F.lit(float(extent)) if isinstance(extent, (int, float)) else _d(extent)
    f1 = _d(lo) / ext
    f2 = _d(hi) / ext
    return (f1 + f2) / F.lit(2.0), f2 - f1


def center_to_corners(center: Column, size: Column, extent: float) -> tuple[Column, Column]:
    """(center, size) fractions to (low, high) corners in units of ``extent``."""
    half = _d(size) / F.lit(2.0)
    return (_d(center) - half) * F.lit(float(extent)), (_d(center) + half) * F.lit(float(extent))


def box_area(width: Column, height: Column, extent_x: float, extent_y: float) -> Column:
    return (_d(width) * F.lit(float(extent_x))) * (_d(height) * F.lit(float(extent_y)))


def intersection_area(l1: Column, t1: Column, r1: Column, b1: Column,
                      l2: Column, t2: Column, r2: Column, b2: Column) -> Column:
    """Overlap area of two corner boxes, 0 when they do not overlap."""
    iw = F.greatest(F.lit(0.0), F.least(r1, r2) - F.greatest(l1, l2))
    ih = F.greatest(F.lit(0.0), F.least(b1, b2) - F.greatest(t1, t2))
    return iw * ih


def iou(inter: Column, area_a: Column, area_b: Column) -> Column:
    """Intersection over union; 0 when the union is 0 (two empty boxes)."""
    union = area_a + area_b - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def center_iou(cx1: Column, cy1: Column, w1: Column, h1: Column,
               cx2: Column, cy2: Column, w2: Column, h2: Column,
               extent: float = 1.0) -> Column:
    """IoU of two center-form boxes (fractions), compared on a common extent."""
    l1, r1 = center_to_corners(cx1, w1, extent)
    t1, b1 = center_to_corners(cy1, h1, extent)
    l2, r2 = center_to_corners(cx2, w2, extent)
    t2, b2 = center_to_corners(cy2, h2, extent)
    inter = intersection_area(l1, t1, r1, b1, l2, t2, r2, b2)
    return iou(inter, box_area(w1, h1, extent, extent), box_area(w2, h2, extent, extent))


def grid_cell(center: Column, grid: Column | int) -> Column:
    """Cell index of a fractional center: ``min(floor(center * G), G - 1)``."""
    g = F.lit(int(grid)) if isinstance(grid, int) else grid
    return F.least(F.floor(_d(center) * g), (g - 1).cast("long")).cast("int")
