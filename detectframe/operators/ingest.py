"""Delivered list files: validation, quarantine and upsert into the annotation catalog.

A delivery is one list file (category or bbox) with a delivery time.  Its data
lines are validated; invalid lines go to quarantine with a reason.  The
catalog holds, per image name, one label and a set of boxes, each tagged with
the *source* it came from, ranked as a struct:

* base rows (the category and box lists): ``(0, <earliest time>, '', line_no)``
* deliveries: ``(1, delivered_at, file_name, line_number)``

Merging is idempotent and order-free: the label is the one with the highest
source; the boxes are those of the highest box source, where two sets from the
same delivery are united (so reprocessing a delivery changes nothing).  Merging
everything at once or delivery by delivery gives the same catalog, which is
what lets the streaming form update the catalog batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.sources.lists import split_lines

N_CLASSES = 50
CORNERS = ["x_1", "y_1", "x_2", "y_2"]
BASE_TIME = "0001-01-01 00:00:00"
CATALOG_COLUMNS = ["image_name", "category_label", *CORNERS]

_INTEGER = r"^[+-]?[0-9]+$"


def _int(c: Column) -> Column:
    """A base-10 integer field as BIGINT, NULL when not an integer or out of INT range."""
    v = F.when(c.rlike(_INTEGER), c.try_cast("long"))
    return F.when(v.between(-(2 ** 31), 2 ** 31 - 1), v)


def delivery_lines(files: DataFrame) -> DataFrame:
    """Every data line of every delivery with its parsed values, ``valid`` flag and ``reason``."""
    lines = split_lines(files)
    n = F.size("fields")
    label = _int(F.try_element_at("fields", F.lit(2)))
    corners = [_int(F.try_element_at("fields", F.lit(i))) for i in (2, 3, 4, 5)]
    is_cat, is_box = F.col("kind") == "category", F.col("kind") == "bbox"
    bad_corner = F.lit(False)
    for c in corners:
        bad_corner = bad_corner | F.coalesce(c < 0, F.lit(True))
    reason = (F.when(~(is_cat | is_box), F.lit("unknown_kind"))
              .when(is_cat & (n != 2), F.lit("wrong_field_count"))
              .when(is_cat & ~F.coalesce(label.between(1, N_CLASSES), F.lit(False)), F.lit("bad_label"))
              .when(is_box & (n != 5), F.lit("wrong_field_count"))
              .when(is_box & bad_corner, F.lit("bad_coordinate")))
    return lines.select(
        "file_name", "kind", "delivered_at", "line_number", F.element_at("fields", 1).alias("image_name"),
        F.when(is_cat & (n == 2), label).cast("int").alias("category_label"),
        *[F.when(is_box & (n == 5), c).cast("int").alias(nm) for c, nm in zip(corners, CORNERS)],
        reason.isNull().alias("valid"), reason.alias("reason"))


def quarantine(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("valid")).select("file_name", "line_number", "image_name", "reason")


def _src(kind: int, at: Column, file: Column, line: Column) -> Column:
    return F.struct(F.lit(kind).alias("rank"), at.cast("timestamp").alias("at"), file.alias("file"),
                    line.cast("long").alias("line"))


def _base_src(line: Column | None = None) -> Column:
    return _src(0, F.lit(BASE_TIME), F.lit(""), line if line is not None else F.lit(0))


def label_candidates(lines: DataFrame) -> DataFrame:
    """Valid category lines as label candidates: ``image_name, label_src, category_label``."""
    c = lines.where(F.col("valid") & (F.col("kind") == "category"))
    return c.select("image_name", _src(1, F.col("delivered_at"), F.col("file_name"), F.col("line_number"))
                    .alias("label_src"), "category_label")


def box_candidates(lines: DataFrame) -> DataFrame:
    """Valid bbox lines as box candidates: ``image_name, boxes_src`` and the corners."""
    b = lines.where(F.col("valid") & (F.col("kind") == "bbox"))
    return b.select("image_name", _src(1, F.col("delivered_at"), F.col("file_name"), F.lit(0)).alias("boxes_src"),
                    *CORNERS)


def base_state(cats: DataFrame, boxes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label and box candidates of the base lists (valid labels, complete corners)."""
    lc = (cats.where(F.col("category_label").between(1, N_CLASSES))
          .select("image_name", _base_src(F.col("line_no")).alias("label_src"), "category_label"))
    complete = F.col("x_1").isNotNull() & F.col("y_1").isNotNull() & F.col("x_2").isNotNull() & F.col("y_2").isNotNull()
    bc = boxes.where(complete).select("image_name", _base_src().alias("boxes_src"), *CORNERS)
    return lc, bc


def merge(labels: DataFrame, boxes: DataFrame) -> DataFrame:
    """Catalog rows from label and box candidates (existing catalog rows may be among them).

    One row per image and kept box, with ``label_src`` and ``boxes_src``; an
    image without a box has NULL corners, one without a label a NULL label.
    """
    lab = (labels.groupBy("image_name").agg(F.max(F.struct("label_src", "category_label")).alias("_l"))
           .select("image_name", "_l.label_src", "_l.category_label"))
    win = boxes.groupBy("image_name").agg(F.max("boxes_src").alias("_w"))
    kept = boxes.join(win, "image_name").where(F.col("boxes_src") == F.col("_w")).drop("_w")
    delivered = kept.where(F.col("boxes_src")["rank"] == 1).dropDuplicates(["image_name", *CORNERS])
    kept = kept.where(F.col("boxes_src")["rank"] == 0).unionByName(delivered)
    return lab.join(kept, "image_name", "full").select("image_name", "label_src", "category_label",
                                                       "boxes_src", *CORNERS)


def catalog_candidates(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An existing catalog split back into label and box candidates."""
    lab = catalog.where(F.col("label_src").isNotNull()).select("image_name", "label_src", "category_label")
    box = catalog.where(F.col("boxes_src").isNotNull()).select("image_name", "boxes_src", *CORNERS)
    return lab, box


def ingest(files: DataFrame, cats: DataFrame, boxes: DataFrame) -> DataFrame:
    """The current catalog after every delivery (with source columns)."""
    lines = delivery_lines(files)
    bl, bb = base_state(cats, boxes)
    return merge(bl.unionByName(label_candidates(lines)), bb.unionByName(box_candidates(lines)))
