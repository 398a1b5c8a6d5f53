"""Annotation lists: join, validation, prepared center boxes and class statistics.

The category list (image -> class) and the box list (image -> pixel corners)
are joined on the raw image name.  A *prepared* row is one (category row, box
row) pair of the same image whose label is valid, whose corners are all present
and whose photo decoded; its corners are moved to match the photo squared to
``T x T`` (scale to height T, then centre-crop or pad the width) and expressed
as fractional center and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.functions import geometry as G
from detectframe.functions.keys import normalize_key
from detectframe.operators.ordering import dense_position, range_bucket

N_CLASSES = 50
TARGET_SIZE = 608
TOP_CATEGORIES = 50

PREPARED_COLUMNS = ["image_name", "object_idx", "category_label",
                    "center_x", "center_y", "width_x", "width_y"]


def valid_label(col: str = "category_label", n_classes: int = N_CLASSES):
    return F.col(col).isNotNull() & F.col(col).between(1, n_classes)


def corners_present(df: DataFrame | None = None):
    return (F.col("x_1").isNotNull() & F.col("y_1").isNotNull()
            & F.col("x_2").isNotNull() & F.col("y_2").isNotNull())


def decoded_photos(photos: DataFrame) -> DataFrame:
    """Photos whose shape is known (decodable): ``image_path, height, width``."""
    return (photos.where(F.col("height").isNotNull() & F.col("width").isNotNull()
                         & (F.col("height") > 0))
            .select("image_path", "height", "width"))


def join_annotations(cats: DataFrame, boxes: DataFrame) -> DataFrame:
    """Full outer join of the two lists on the exact raw image name.

    Repeated names multiply; a row without a partner appears once with the
    other side NULL.  ``match_status`` says which side(s) a row came from.
    Built as an inner join plus one anti join per side rather than as one full
    outer join: those joins let adaptive execution split a name that holds a
    large share of either list, which a full outer join cannot.
    """
    c = cats.select(F.col("image_name").alias("c_name"), "category_label",
                    F.col("line_no").alias("category_line_no"))
    b = boxes.select(F.col("image_name").alias("b_name"), "x_1", "y_1", "x_2", "y_2",
                     F.col("line_no").alias("box_line_no"))
    box_cols = ["x_1", "y_1", "x_2", "y_2", "box_line_no"]
    both = (c.join(b, c.c_name == b.b_name, "inner")
            .select(F.col("c_name").alias("image_name"), "category_line_no", "box_line_no", "category_label",
                    *box_cols[:4], F.lit("both").alias("match_status")))
    c_only = (c.join(b.select("b_name"), c.c_name == b.b_name, "left_anti")
              .select(F.col("c_name").alias("image_name"), "category_line_no",
                      F.lit(None).cast("long").alias("box_line_no"), "category_label",
                      *[F.lit(None).cast("int").alias(x) for x in box_cols[:4]],
                      F.lit("category_only").alias("match_status")))
    b_only = (b.join(c.select("c_name"), b.b_name == c.c_name, "left_anti")
              .select(F.col("b_name").alias("image_name"), F.lit(None).cast("long").alias("category_line_no"),
                      "box_line_no", F.lit(None).cast("int").alias("category_label"), *box_cols[:4],
                      F.lit("box_only").alias("match_status")))
    return both.unionByName(c_only).unionByName(b_only)


def _prepared_pairs(cats: DataFrame, boxes: DataFrame, photos: DataFrame,
                    target: int, n_classes: int) -> DataFrame:
    """Valid (category row, box row) pairs with ``object_idx`` and photo shape.

    ``object_idx`` numbers the pairs of a normalized key by category line, then
    box line.  Pairs are a per-raw-name product, so the index is the number of
    pairs of earlier category rows (each contributes its name's box count) plus
    the box's rank within its raw name.  Both ranks are skew-safe positions, so
    no window ever holds a whole (possibly huge) image group, and the pairs are
    never numbered by a window over the product.
    """
    c = cats.where(valid_label(n_classes=n_classes)).select("image_name", "category_label", "line_no")
    b = boxes.where(corners_present()).select("image_name", "x_1", "y_1", "x_2", "y_2", "line_no")
    p = decoded_photos(photos)

    b_ranked = dense_position(b, ["image_name"], ["line_no"], range_bucket("line_no"),
                              position_col="box_rank")
    box_counts = b.groupBy("image_name").agg(F.count(F.lit(1)).alias("n_boxes"))

    c_kept = (c.join(box_counts, "image_name")
              .join(p, c.image_name == p.image_path)
              .withColumn("key", normalize_key("image_name")))
    c_ranked = dense_position(c_kept, ["key"], ["line_no"], range_bucket("line_no"),
                              position_col="pairs_before", weight=F.col("n_boxes"))
    pairs = (c_ranked.select("image_name", "key", "category_label", "height", "width",
                             "pairs_before", F.col("line_no").alias("category_line_no"))
             .join(b_ranked.withColumnRenamed("line_no", "box_line_no"), "image_name"))
    return pairs.withColumn("object_idx", (F.col("pairs_before") + F.col("box_rank")).cast("int"))


def prepare_boxes(cats: DataFrame, boxes: DataFrame, photos: DataFrame,
                  target: int = TARGET_SIZE, n_classes: int = N_CLASSES,
                  keep_lines: bool = False) -> DataFrame:
    """Prepared center boxes: one row per valid pair, keyed by (image_name, object_idx).

    Corners move as the photo is squared to ``target``: ``s = T/h``,
    ``offset = (T - w*s)/2``, ``x' = x*s + offset``, ``y' = y*s``, no clipping.
    Centers and sizes are fractions of ``T``; swapped corners keep a negative size.
    """
    pairs = _prepared_pairs(cats, boxes, photos, target, n_classes)
    cols = [F.col("key").alias("image_name"), "object_idx", "category_label", *squared_box(target)]
    if keep_lines:
        cols += ["category_line_no", "box_line_no"]
    return pairs.select(*cols)


def squared_box(target: int) -> list[Column]:
    """Center and size, as fractions of the squared photo, from pixel corners and the photo's height and width."""
    s = G.letterbox_scale(F.col("height"), target)
    off = G.letterbox_offset(F.col("width"), s, target)
    cx, wx = G.corners_to_center(G.letterbox_x(F.col("x_1"), s, off),
                                 G.letterbox_x(F.col("x_2"), s, off), target)
    cy, wy = G.corners_to_center(G.letterbox_y(F.col("y_1"), s), G.letterbox_y(F.col("y_2"), s), target)
    return [cx.alias("center_x"), cy.alias("center_y"), wx.alias("width_x"), wy.alias("width_y")]


def labelled_boxes(rows: DataFrame, photos: DataFrame, target: int = TARGET_SIZE,
                   n_classes: int = N_CLASSES) -> DataFrame:
    """Center boxes of (image, label, corners) rows that are valid and whose photo decoded, without numbers."""
    p = decoded_photos(photos)
    usable = rows.where(valid_label(n_classes=n_classes) & corners_present())
    return (usable.join(p, usable.image_name == p.image_path)
            .select(normalize_key("image_name").alias("image_name"), "category_label", *squared_box(target)))


def unnumbered_boxes(cats: DataFrame, boxes: DataFrame, photos: DataFrame) -> DataFrame:
    """The rows of ``prepare_boxes`` without ``object_idx``: each list is read once and nothing is ranked."""
    return labelled_boxes(cats.drop("line_no").join(boxes.drop("line_no"), "image_name"), photos)


def quarantine_pairs(cats: DataFrame, boxes: DataFrame, photos: DataFrame,
                     n_classes: int = N_CLASSES) -> DataFrame:
    """Joined pairs that cannot be prepared, one row per pair and reason.

    Reasons: ``bad_label`` (NULL or outside 1..C), ``missing_corner``,
    ``missing_photo`` (no scanned file), ``undecodable_photo`` (no shape).
    """
    j = join_annotations(cats, boxes).where(F.col("match_status") == "both")
    ph = photos.select("image_path", "height", "width")
    j = j.join(ph, j.image_name == ph.image_path, "left")
    reasons = F.array_compact(F.array(
        F.when(~valid_label() | F.col("category_label").isNull(), F.lit("bad_label")),
        F.when(~corners_present(), F.lit("missing_corner")),
        F.when(F.col("image_path").isNull(), F.lit("missing_photo")),
        F.when(F.col("image_path").isNotNull()
               & (F.col("height").isNull() | F.col("width").isNull() | (F.col("height") <= 0)),
               F.lit("undecodable_photo")),
    ))
    return (j.withColumn("reason", F.explode(reasons))
            .select("image_name", "category_line_no", "box_line_no", "reason"))


def unusable_rows(rows: DataFrame, photos: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """(image, label, corners) rows that ``labelled_boxes`` leaves out, one row for each reason."""
    shapes = photos.groupBy("image_path").agg(F.max((F.col("height") > 0) & F.col("width").isNotNull()).alias("decoded"))
    j = rows.join(shapes, rows.image_name == shapes.image_path, "left")
    reasons = F.array_compact(F.array(
        F.when(~valid_label(n_classes=n_classes), F.lit("bad_label")), F.when(~corners_present(), F.lit("missing_corner")),
        F.when(F.col("image_path").isNull(), F.lit("missing_photo")),
        F.when(F.col("image_path").isNotNull() & ~F.coalesce("decoded", F.lit(False)), F.lit("undecodable_photo"))))
    return j.select(*rows.columns, F.explode(reasons).alias("reason"))


def unmatched_rows(cats: DataFrame, boxes: DataFrame) -> DataFrame:
    """List rows without a partner on the other list (reported by the preparation job)."""
    return join_annotations(cats, boxes).where(F.col("match_status") != "both")


def category_counts(cats: DataFrame) -> DataFrame:
    """Rows and distinct images per label (NULL and invalid labels included), plus a total row."""
    per = cats.groupBy("category_label").agg(F.count(F.lit(1)).alias("n_rows"),
                                             F.countDistinct("image_name").alias("n_images"))
    total = cats.agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("image_name").alias("n_images"))
    return (per.select("category_label", F.lit(False).alias("is_total"), "n_rows", "n_images")
            .unionByName(total.select(F.lit(None).cast("int").alias("category_label"),
                                      F.lit(True).alias("is_total"), "n_rows", "n_images")))


def top_categories(cats: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` labels with most rows (ties to the lower label); invalid labels count too.

    The result has at most ``n`` rows, a proven bound, so it can be broadcast.
    """
    counts = cats.where(F.col("category_label").isNotNull()).groupBy("category_label").count()
    return counts.orderBy(F.desc("count"), F.asc("category_label")).limit(n).select("category_label")


def keep_top_categories(cats: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Category rows whose label is among the ``n`` most frequent, unchanged."""
    top = F.broadcast(top_categories(cats, n))
    return cats.join(top, "category_label", "left_semi").select("image_name", "category_label", "line_no")


def category_box_stats(prepared: DataFrame, cats: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Box count and mean size per top-``n`` category, over prepared boxes."""
    top = F.broadcast(top_categories(cats, n))
    return (prepared.join(top, "category_label", "left_semi")
            .groupBy("category_label")
            .agg(F.count(F.lit(1)).alias("n_boxes"), F.avg("width_x").alias("mean_width_x"),
                 F.avg("width_y").alias("mean_width_y")))


def box_quality_report(prepared: DataFrame) -> DataFrame:
    """Per category: boxes whose center, size or extent leaves the squared photo."""
    cx, cy, wx, wy = (F.col(c) for c in ("center_x", "center_y", "width_x", "width_y"))
    center_out = (cx < 0) | (cx >= 1) | (cy < 0) | (cy >= 1)
    nonpos = (wx <= 0) | (wy <= 0)
    edge_out = ((cx - wx / 2 < 0) | (cx + wx / 2 > 1) | (cy - wy / 2 < 0) | (cy + wy / 2 > 1))
    return prepared.groupBy("category_label").agg(
        F.count(F.lit(1)).alias("n_boxes"),
        F.count(F.when(center_out, 1)).alias("n_center_outside"),
        F.count(F.when(nonpos, 1)).alias("n_nonpositive"),
        F.count(F.when(edge_out, 1)).alias("n_edge_outside"),
        F.avg(wx * wy).alias("mean_area"))


def image_keys(cats: DataFrame, boxes: DataFrame, photos: DataFrame) -> DataFrame:
    """Every distinct raw path of the three tables with its normalized key."""
    paths = (cats.select(F.col("image_name").alias("raw_path"))
             .union(boxes.select(F.col("image_name").alias("raw_path")))
             .union(photos.select(F.col("image_path").alias("raw_path")))
             .where(F.col("raw_path").isNotNull()).distinct())
    return paths.select("raw_path", normalize_key("raw_path").alias("image_name"))


def catalog_photos(photos: DataFrame, cats: DataFrame, boxes: DataFrame) -> DataFrame:
    """One row per scanned photo: key, shape, and whether it is annotated and usable."""
    in_c = cats.select(F.col("image_name").alias("image_path")).distinct().withColumn("in_category", F.lit(True))
    in_b = boxes.select(F.col("image_name").alias("image_path")).distinct().withColumn("in_boxes", F.lit(True))
    out = (photos.select("image_path", "height", "width", "n_channels")
           .join(in_c, "image_path", "left").join(in_b, "image_path", "left"))
    decodable = F.col("height").isNotNull()
    in_category = F.coalesce(F.col("in_category"), F.lit(False))
    in_boxes = F.coalesce(F.col("in_boxes"), F.lit(False))
    return out.select("image_path", normalize_key("image_path").alias("image_name"),
                      "height", "width", "n_channels", decodable.alias("decodable"),
                      in_category.alias("in_category"), in_boxes.alias("in_boxes"),
                      (decodable & in_category & in_boxes).alias("usable"))


def validate_annotations(cats: DataFrame, boxes: DataFrame, photos: DataFrame,
                         n_classes: int = N_CLASSES) -> DataFrame:
    """Every rejected list row with its reason(s), for quarantine.

    Category rows: null_label, label_out_of_range, conflicting_label, no_box.
    Box rows: null_corner, not_ordered, outside_photo, no_category, repeated_line.
    Both: no_photo.  Image-level facts (label conflicts, partners, photos) are
    computed once per image by aggregation and joined back by name.
    """
    decoded = (photos.where(F.col("height").isNotNull())
               .select(F.col("image_path").alias("image_name"), "height", "width"))
    has_photo = decoded.select("image_name").distinct().withColumn("has_photo", F.lit(True))
    box_names = boxes.select("image_name").distinct().withColumn("has_box", F.lit(True))
    cat_names = cats.select("image_name").distinct().withColumn("has_cat", F.lit(True))
    n_labels = (cats.where(F.col("category_label").isNotNull()).groupBy("image_name")
                .agg(F.countDistinct("category_label").alias("n_labels")))

    c = (cats.join(box_names, "image_name", "left").join(has_photo, "image_name", "left")
         .join(n_labels, "image_name", "left"))
    label = F.col("category_label")
    c_reasons = F.array_compact(F.array(
        F.when(label.isNull(), F.lit("null_label")),
        F.when(label.isNotNull() & ~label.between(1, n_classes), F.lit("label_out_of_range")),
        F.when(label.isNotNull() & (F.col("n_labels") > 1), F.lit("conflicting_label")),
        F.when(F.col("has_box").isNull(), F.lit("no_box")),
        F.when(F.col("has_photo").isNull(), F.lit("no_photo")),
    ))
    c_out = c.select(F.lit("category_list").alias("list"), "line_no", "image_name",
                     F.explode(c_reasons).alias("reason"))

    corner_cols = ["image_name", "x_1", "y_1", "x_2", "y_2"]
    first_line = (boxes.where(corners_present()).groupBy(*corner_cols)
                  .agg(F.min("line_no").alias("_first")))
    b = (boxes.join(first_line, corner_cols, "left")
         .join(cat_names, "image_name", "left").join(decoded, "image_name", "left"))
    null_corner = ~corners_present()
    below_zero = (F.col("x_1") < 0) | (F.col("y_1") < 0) | (F.col("x_2") < 0) | (F.col("y_2") < 0)
    past_edge = F.col("height").isNotNull() & ((F.col("x_2") > F.col("width"))
                                               | (F.col("y_2") > F.col("height")))
    b_reasons = F.array_compact(F.array(
        F.when(null_corner, F.lit("null_corner")),
        F.when(F.coalesce((F.col("x_2") <= F.col("x_1")) | (F.col("y_2") <= F.col("y_1")), F.lit(False)),
               F.lit("not_ordered")),
        F.when(F.coalesce(below_zero, F.lit(False)) | F.coalesce(past_edge, F.lit(False)),
               F.lit("outside_photo")),
        F.when(F.col("has_cat").isNull(), F.lit("no_category")),
        F.when(F.col("line_no") > F.col("_first"), F.lit("repeated_line")),
        F.when(F.col("height").isNull(), F.lit("no_photo")),
    ))
    b_out = b.select(F.lit("box_list").alias("list"), "line_no", "image_name",
                     F.explode(b_reasons).alias("reason"))
    return c_out.unionByName(b_out)
