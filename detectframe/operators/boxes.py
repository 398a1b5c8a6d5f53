"""Box-level geometry operators over tables of boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from detectframe.functions import geometry as G
from detectframe.operators.annotations import corners_present, decoded_photos


def _with_photo_shape(boxes: DataFrame, photos: DataFrame) -> DataFrame:
    p = decoded_photos(photos)
    return (boxes.where(corners_present())
            .join(p, boxes.image_name == p.image_path)
            .drop("image_path"))


def letterbox_boxes(boxes: DataFrame, photos: DataFrame,
                    target_h: int = 608, target_w: int = 608) -> DataFrame:
    """Pixel corners moved to match the photo scaled to ``target_h`` and cropped or padded to ``target_w``.

    No clipping; swapped corners stay swapped.  A target equal to the photo's
    own shape leaves the corners unchanged.
    """
    j = _with_photo_shape(boxes, photos)
    s = G.letterbox_scale(F.col("height"), target_h)
    off = G.letterbox_offset(F.col("width"), s, target_w)
    return j.select("line_no",
                    G.letterbox_x(F.col("x_1"), s, off).alias("x_1"),
                    G.letterbox_y(F.col("y_1"), s).alias("y_1"),
                    G.letterbox_x(F.col("x_2"), s, off).alias("x_2"),
                    G.letterbox_y(F.col("y_2"), s).alias("y_2"))


def corners_to_center(boxes: DataFrame, photos: DataFrame) -> DataFrame:
    """Pixel corners of the original photo to fractional center and size."""
    j = _with_photo_shape(boxes, photos)
    cx, wx = G.corners_to_center(F.col("x_1"), F.col("x_2"), F.col("width"))
    cy, wy = G.corners_to_center(F.col("y_1"), F.col("y_2"), F.col("height"))
    return j.select("line_no", cx.alias("center_x"), cy.alias("center_y"),
                    wx.alias("width_x"), wy.alias("width_y"))


def center_to_corners(prepared: DataFrame, extent_x: float = 13, extent_y: float = 13) -> DataFrame:
    """Center boxes to corners and area in units of the extent (grid cells or pixels)."""
    left, right = G.center_to_corners(F.col("center_x"), F.col("width_x"), extent_x)
    top, bottom = G.center_to_corners(F.col("center_y"), F.col("width_y"), extent_y)
    return prepared.select("image_name", "object_idx", left.alias("left"), top.alias("top"),
                           right.alias("right"), bottom.alias("bottom"),
                           G.box_area(F.col("width_x"), F.col("width_y"), extent_x, extent_y).alias("area"))


def box_iou(prepared: DataFrame, extent: float = 13) -> DataFrame:
    """Overlap of every ordered pair of distinct objects of one image.

    Boxes become corners on the given extent; pairs come from an equi-join on
    the image key (never a cross join), so the work per image grows with the
    square of its object count, as the result itself does.
    """
    corners = center_to_corners(prepared, extent, extent)
    a = corners.select("image_name", *[F.col(c).alias(f"a_{c}") for c in
                                       ("object_idx", "left", "top", "right", "bottom", "area")])
    b = corners.select(F.col("image_name").alias("b_image"), *[F.col(c).alias(f"b_{c}") for c in
                                       ("object_idx", "left", "top", "right", "bottom", "area")])
    j = a.join(b, (a.image_name == b.b_image) & (a.a_object_idx != b.b_object_idx))
    inter = G.intersection_area(F.col("a_left"), F.col("a_top"), F.col("a_right"), F.col("a_bottom"),
                                F.col("b_left"), F.col("b_top"), F.col("b_right"), F.col("b_bottom"))
    return (j.withColumn("intersection", inter)
            .select("image_name", F.col("a_object_idx").alias("object_a"),
                    F.col("b_object_idx").alias("object_b"), F.col("a_area").alias("area_a"),
                    F.col("b_area").alias("area_b"), "intersection",
                    G.iou(F.col("intersection"), F.col("a_area"), F.col("b_area")).alias("iou")))
