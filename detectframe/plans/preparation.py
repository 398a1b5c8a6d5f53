"""Dataset preparation jobs over a folder of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that write
(the whole preparation job) put their tables under the session's work folder
and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from detectframe.operators import annotations as A
from detectframe.operators import boxes as B
from detectframe.plans.sql import PREPARED_CTE, TOP_CATEGORIES_CTE, key_sql
from detectframe.session import finish_run, output_path, work_dir
from detectframe.sources.tables import Tables


def prepared_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared center boxes (lazy): one row per valid (category, box) pair of a decoded photo."""
    t = Tables(spark, data_dir)
    return A.prepare_boxes(t.category_list, t.box_list, t.photo_files)


def unnumbered_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared center boxes without object numbers, for jobs that don't need them."""
    t = Tables(spark, data_dir)
    return A.unnumbered_boxes(t.category_list, t.box_list, t.photo_files)


def prepared_checkpoint(spark: SparkSession, data_dir: str, part: Callable[[DataFrame], DataFrame] = lambda boxes: boxes) -> DataFrame:
    """Prepared center boxes computed once and saved as a reliable checkpoint.

    For jobs that read the prepared boxes in several branches (splits, targets,
    pairs): the preparation plan (joins and position numbering) then runs once,
    and the lineage below the checkpoint is cut.  ``part`` picks what of the boxes is
    needed, so nothing else is moved or saved.
    """
    work_dir(spark)
    return part(prepared_boxes(spark, data_dir)).checkpoint()


PREPARED_BOXES_SQL = f"WITH {PREPARED_CTE} SELECT * FROM prepared"


def join_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of the category and box lists with a match status per row."""
    t = Tables(spark, data_dir)
    return A.join_annotations(t.category_list, t.box_list)


JOIN_ANNOTATIONS_SQL = """
SELECT coalesce(c.image_name, b.image_name) AS image_name, c.line_no AS category_line_no,
       b.line_no AS box_line_no, c.category_label, b.x_1, b.y_1, b.x_2, b.y_2,
       CASE WHEN c.line_no IS NOT NULL AND b.line_no IS NOT NULL THEN 'both'
            WHEN c.line_no IS NOT NULL THEN 'category_only' ELSE 'box_only' END AS match_status
FROM category_list c FULL OUTER JOIN box_list b ON c.image_name = b.image_name
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category list rows and distinct images per label, plus a total row."""
    return A.category_counts(Tables(spark, data_dir).category_list)


CATEGORY_COUNTS_SQL = """
SELECT category_label, false AS is_total, count(*) AS n_rows, count(DISTINCT image_name) AS n_images
FROM category_list GROUP BY category_label
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT image_name) FROM category_list
"""


def keep_top_categories(spark: SparkSession, data_dir: str, n: int = A.TOP_CATEGORIES) -> DataFrame:
    """Category list rows whose label is among the ``n`` most frequent."""
    return A.keep_top_categories(Tables(spark, data_dir).category_list, n)


KEEP_TOP_CATEGORIES_SQL = f"""
WITH {TOP_CATEGORIES_CTE}
SELECT image_name, category_label, line_no FROM category_list
WHERE category_label IN (SELECT category_label FROM top_categories)
"""


def category_box_stats(spark: SparkSession, data_dir: str, n: int = A.TOP_CATEGORIES) -> DataFrame:
    """After squaring photos to 608: box count and mean size of each top-``n`` category."""
    t = Tables(spark, data_dir)
    return A.category_box_stats(A.unnumbered_boxes(t.category_list, t.box_list, t.photo_files), t.category_list, n)


CATEGORY_BOX_STATS_SQL = f"""
WITH {PREPARED_CTE}, {TOP_CATEGORIES_CTE}
SELECT category_label, count(*) AS n_boxes, avg(width_x) AS mean_width_x, avg(width_y) AS mean_width_y
FROM prepared WHERE category_label IN (SELECT category_label FROM top_categories)
GROUP BY category_label
"""


def box_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, prepared boxes whose center, size or extent leaves the squared photo."""
    return A.box_quality_report(unnumbered_boxes(spark, data_dir))


BOX_QUALITY_REPORT_SQL = f"""
WITH {PREPARED_CTE}
SELECT category_label, count(*) AS n_boxes,
  count(*) FILTER (WHERE center_x < 0 OR center_x >= 1 OR center_y < 0 OR center_y >= 1) AS n_center_outside,
  count(*) FILTER (WHERE width_x <= 0 OR width_y <= 0) AS n_nonpositive,
  count(*) FILTER (WHERE center_x - width_x / 2 < 0 OR center_x + width_x / 2 > 1
                      OR center_y - width_y / 2 < 0 OR center_y + width_y / 2 > 1) AS n_edge_outside,
  avg(width_x * width_y) AS mean_area
FROM prepared GROUP BY category_label
"""


def normalize_image_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw path of the lists and the photo scan with its image key."""
    t = Tables(spark, data_dir)
    return A.image_keys(t.category_list, t.box_list, t.photo_files)


NORMALIZE_IMAGE_KEYS_SQL = f"""
SELECT raw_path, {key_sql('raw_path')} AS image_name FROM (
  SELECT image_name AS raw_path FROM category_list UNION
  SELECT image_name FROM box_list UNION
  SELECT image_path FROM photo_files) WHERE raw_path IS NOT NULL
"""


def catalog_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo scan to catalog: key, shape, annotation and usability flags."""
    t = Tables(spark, data_dir)
    return A.catalog_photos(t.photo_files, t.category_list, t.box_list)


CATALOG_PHOTOS_SQL = f"""
SELECT image_path, {key_sql('image_path')} AS image_name, height, width, n_channels,
  height IS NOT NULL AS decodable,
  image_path IN (SELECT image_name FROM category_list) AS in_category,
  image_path IN (SELECT image_name FROM box_list) AS in_boxes,
  height IS NOT NULL AND image_path IN (SELECT image_name FROM category_list)
    AND image_path IN (SELECT image_name FROM box_list) AS usable
FROM photo_files
"""


def validate_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected category or box list row with its reason."""
    t = Tables(spark, data_dir)
    return A.validate_annotations(t.category_list, t.box_list, t.photo_files)


VALIDATE_ANNOTATIONS_SQL = """
WITH photo AS (SELECT image_path, height, width FROM photo_files WHERE height IS NOT NULL),
nlab AS (SELECT image_name, count(DISTINCT category_label) AS n FROM category_list
         WHERE category_label IS NOT NULL GROUP BY image_name),
firsts AS (SELECT image_name, x_1, y_1, x_2, y_2, min(line_no) AS first_line FROM box_list
           WHERE x_1 IS NOT NULL AND y_1 IS NOT NULL AND x_2 IS NOT NULL AND y_2 IS NOT NULL
           GROUP BY ALL),
c AS (
  SELECT 'category_list' AS list, c.line_no, c.image_name, r.reason FROM category_list c
  LEFT JOIN nlab ON nlab.image_name = c.image_name,
  LATERAL (SELECT unnest([
    CASE WHEN c.category_label IS NULL THEN 'null_label' END,
    CASE WHEN c.category_label IS NOT NULL AND NOT c.category_label BETWEEN 1 AND 50 THEN 'label_out_of_range' END,
    CASE WHEN c.category_label IS NOT NULL AND nlab.n > 1 THEN 'conflicting_label' END,
    CASE WHEN c.image_name NOT IN (SELECT image_name FROM box_list) THEN 'no_box' END,
    CASE WHEN c.image_name NOT IN (SELECT image_path FROM photo) THEN 'no_photo' END]) AS reason) r
  WHERE r.reason IS NOT NULL),
b AS (
  SELECT 'box_list' AS list, b.line_no, b.image_name, r.reason FROM box_list b
  LEFT JOIN photo p ON p.image_path = b.image_name
  LEFT JOIN firsts f ON f.image_name = b.image_name AND f.x_1 = b.x_1 AND f.y_1 = b.y_1
                    AND f.x_2 = b.x_2 AND f.y_2 = b.y_2,
  LATERAL (SELECT unnest([
    CASE WHEN b.x_1 IS NULL OR b.y_1 IS NULL OR b.x_2 IS NULL OR b.y_2 IS NULL THEN 'null_corner' END,
    CASE WHEN b.x_2 <= b.x_1 OR b.y_2 <= b.y_1 THEN 'not_ordered' END,
    CASE WHEN coalesce(b.x_1 < 0 OR b.y_1 < 0 OR b.x_2 < 0 OR b.y_2 < 0, false)
           OR coalesce(p.height IS NOT NULL AND (b.x_2 > p.width OR b.y_2 > p.height), false)
         THEN 'outside_photo' END,
    CASE WHEN b.image_name NOT IN (SELECT image_name FROM category_list) THEN 'no_category' END,
    CASE WHEN b.line_no > f.first_line THEN 'repeated_line' END,
    CASE WHEN p.image_path IS NULL THEN 'no_photo' END]) AS reason) r
  WHERE r.reason IS NOT NULL)
SELECT * FROM c UNION ALL SELECT * FROM b
"""


def letterbox_boxes(spark: SparkSession, data_dir: str, target_h: int = 608,
                    target_w: int = 608) -> DataFrame:
    """Box list corners moved to match each photo squared to the target."""
    t = Tables(spark, data_dir)
    return B.letterbox_boxes(t.box_list, t.photo_files, target_h, target_w)


LETTERBOX_BOXES_SQL = """
WITH j AS (
  SELECT b.line_no, b.x_1, b.y_1, b.x_2, b.y_2, 608e0 / p.height AS s,
         (608e0 - p.width * (608e0 / p.height)) / 2e0 AS off
  FROM box_list b JOIN photo_files p ON p.image_path = b.image_name
  WHERE p.height IS NOT NULL AND p.width IS NOT NULL AND p.height > 0
    AND b.x_1 IS NOT NULL AND b.y_1 IS NOT NULL AND b.x_2 IS NOT NULL AND b.y_2 IS NOT NULL)
SELECT line_no, x_1 * s + off AS x_1, y_1 * s AS y_1, x_2 * s + off AS x_2, y_2 * s AS y_2 FROM j
"""


def corners_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box list corners to fractional center and size of the original photo."""
    t = Tables(spark, data_dir)
    return B.corners_to_center(t.box_list, t.photo_files)


CORNERS_TO_CENTER_SQL = """
SELECT b.line_no,
  (CAST(b.x_1 AS DOUBLE) / p.width + CAST(b.x_2 AS DOUBLE) / p.width) / 2e0 AS center_x,
  (CAST(b.y_1 AS DOUBLE) / p.height + CAST(b.y_2 AS DOUBLE) / p.height) / 2e0 AS center_y,
  CAST(b.x_2 AS DOUBLE) / p.width - CAST(b.x_1 AS DOUBLE) / p.width AS width_x,
  CAST(b.y_2 AS DOUBLE) / p.height - CAST(b.y_1 AS DOUBLE) / p.height AS width_y
FROM box_list b JOIN photo_files p ON p.image_path = b.image_name
WHERE p.height IS NOT NULL AND p.width IS NOT NULL AND p.height > 0
  AND b.x_1 IS NOT NULL AND b.y_1 IS NOT NULL AND b.x_2 IS NOT NULL AND b.y_2 IS NOT NULL
"""


def center_to_corners(spark: SparkSession, data_dir: str, extent_x: float = 13,
                      extent_y: float = 13) -> DataFrame:
    """Prepared center boxes as corners and area in grid cells (or pixels)."""
    return B.center_to_corners(prepared_boxes(spark, data_dir), extent_x, extent_y)


CENTER_TO_CORNERS_SQL = f"""
WITH {PREPARED_CTE}
SELECT image_name, object_idx,
  (center_x - width_x / 2e0) * 13e0 AS "left", (center_y - width_y / 2e0) * 13e0 AS top,
  (center_x + width_x / 2e0) * 13e0 AS "right", (center_y + width_y / 2e0) * 13e0 AS bottom,
  (width_x * 13e0) * (width_y * 13e0) AS area
FROM prepared
"""


def box_iou(spark: SparkSession, data_dir: str, extent: float = 13) -> DataFrame:
    """Areas, intersection and IoU of every ordered pair of objects in one image."""
    return B.box_iou(prepared_checkpoint(spark, data_dir), extent)


BOX_IOU_SQL = f"""
WITH {PREPARED_CTE},
k AS (SELECT image_name, object_idx,
  (center_x - width_x / 2e0) * 13e0 AS l, (center_y - width_y / 2e0) * 13e0 AS t,
  (center_x + width_x / 2e0) * 13e0 AS r, (center_y + width_y / 2e0) * 13e0 AS b,
  (width_x * 13e0) * (width_y * 13e0) AS area FROM prepared),
j AS (SELECT a.image_name, a.object_idx AS object_a, b.object_idx AS object_b, a.area AS area_a,
  b.area AS area_b,
  greatest(0e0, least(a.r, b.r) - greatest(a.l, b.l)) * greatest(0e0, least(a.b, b.b) - greatest(a.t, b.t))
    AS intersection
  FROM k a JOIN k b ON a.image_name = b.image_name AND a.object_idx <> b.object_idx)
SELECT *, CASE WHEN area_a + area_b - intersection = 0 THEN 0e0
               ELSE intersection / (area_a + area_b - intersection) END AS iou FROM j
"""


def prepare_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole preparation job; returns the written center-box table read back.

    Writes, into a new run folder under ``out_dir`` (default: the work folder's ``prepare_dataset``):
    ``boxes`` the prepared center boxes, ``quarantine`` pairs that cannot be
    prepared with their reason, ``unmatched`` list rows without a partner,
    ``images`` the photos squared to 608 x 608 by key, and ``left_out_photos``
    those whose key another photo holds.  Every table is written
    into a new run folder, so a rerun after a stop writes a complete new copy
    (never appending to a partial one) and returns it; ``session.newest_run`` finds it later.
    """
    from detectframe.operators import images as I

    t = Tables(spark, data_dir)
    root = output_path(spark, "prepare_dataset", out_dir)
    cats, boxes, photos = t.category_list, t.box_list, t.photo_files
    A.prepare_boxes(cats, boxes, photos).write.mode("errorifexists").parquet(f"{root}/boxes")
    A.quarantine_pairs(cats, boxes, photos).write.mode("errorifexists").parquet(f"{root}/quarantine")
    A.unmatched_rows(cats, boxes).write.mode("errorifexists").parquet(f"{root}/unmatched")
    I.photos_without_key(t.photo_pixels).write.mode("errorifexists").parquet(f"{root}/left_out_photos")
    I.write_image_table(I.standardize_images(I.image_table(I.one_photo_per_key(t.photo_pixels))), f"{root}/images")
    finish_run(spark, root)
    return spark.read.parquet(f"{root}/boxes").select(*A.PREPARED_COLUMNS)


PREPARE_DATASET_SQL = PREPARED_BOXES_SQL
