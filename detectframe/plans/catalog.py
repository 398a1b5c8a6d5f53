"""Catalog jobs: list parsing, limits, index subsets, batches, unions and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectframe.operators import catalog as C
from detectframe.operators import copies
from detectframe.plans.preparation import prepared_checkpoint
from detectframe.plans.sql import PREPARED_CTE
from detectframe.sources.lists import parse_lines, split_lines
from detectframe.sources.lists import read_annotation_list as parse_list_files
from detectframe.sources.tables import Tables


def read_annotation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered list files parsed into typed rows, one per data line."""
    return parse_list_files(Tables(spark, data_dir).list_files)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` category list rows in list order (``n = -1``: all)."""
    cats = Tables(spark, data_dir).category_list
    return C.limit_rows(cats, n).select("image_name", "category_label", "line_no")


READ_ANNOTATION_LIST_SQL = r"""
WITH raw AS (
  SELECT f.file_name, f.kind, u.pos AS line_number,
         regexp_replace(regexp_replace(u.line, '\r$', ''), '^\s+|\s+$', '', 'g') AS text
  FROM list_files f, LATERAL (SELECT unnest(string_split(f.content, chr(10))) AS line,
                                     generate_subscripts(string_split(f.content, chr(10)), 1) AS pos) u),
l AS (SELECT *, regexp_split_to_array(text, '\s+') AS fields FROM raw WHERE line_number > 2 AND length(text) > 0),
k AS (
  SELECT *,
    kind = 'category' AND len(fields) = 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
      AND TRY_CAST(fields[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647 AS cat_ok,
    kind = 'bbox' AND len(fields) = 5
      AND list_bool_and(list_transform(fields[2:5], lambda v: regexp_full_match(v, '[+-]?[0-9]+')
                                          AND TRY_CAST(v AS BIGINT) BETWEEN -2147483648 AND 2147483647)) AS box_ok
  FROM l)
SELECT file_name, CAST(line_number AS INTEGER) AS line_number, kind, fields[1] AS image_name,
  CASE WHEN cat_ok THEN CAST(fields[2] AS INTEGER) END AS category_label,
  CASE WHEN box_ok THEN CAST(fields[2] AS INTEGER) END AS x_1, CASE WHEN box_ok THEN CAST(fields[3] AS INTEGER) END AS y_1,
  CASE WHEN box_ok THEN CAST(fields[4] AS INTEGER) END AS x_2, CASE WHEN box_ok THEN CAST(fields[5] AS INTEGER) END AS y_2,
  coalesce(cat_ok OR box_ok, false) AS parsed
FROM k
"""


LIMIT_ROWS_SQL = "SELECT image_name, category_label, line_no FROM category_list ORDER BY line_no LIMIT 1000"


def subset_by_keys(spark: SparkSession, data_dir: str, step: int = 7) -> DataFrame:
    """Category list rows named by an index list (default: every ``step``-th position)."""
    cats = Tables(spark, data_dir).category_list
    positions = C.every_nth_position(spark, cats, step)
    return C.subset_by_keys(cats, positions).select("position", "image_name", "category_label", "line_no")


SUBSET_BY_KEYS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS position, image_name, category_label, line_no
  FROM category_list) WHERE position % 7 = 0
"""


def assign_batches(spark: SparkSession, data_dir: str, size: int = 32, epochs: int = 3) -> DataFrame:
    """Category list rows in consecutive batches of ``size``, the same for every epoch."""
    return C.assign_batches(Tables(spark, data_dir).category_list, size, epochs)


ASSIGN_BATCHES_SQL = """
WITH p AS (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS p FROM category_list)
SELECT CAST(e.epoch AS INTEGER) AS epoch, line_no, p // 32 AS batch_idx, CAST(p % 32 AS INTEGER) AS position_in_batch
FROM p, range(1, 4) e(epoch)
"""


def union_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered category rows appended after the category list, renumbered after it."""
    t = Tables(spark, data_dir)
    parsed = parse_lines(split_lines(t.list_files.where("kind = 'category'"))).where("parsed")
    # Buckets follow the right side's order (delivery, file, line range), so a
    # single large delivery is still numbered in many parallel pieces.
    bucket = F.struct("delivered_at", "file_name", F.floor(F.col("line_number") / 65536).alias("_r"))
    return C.union_catalogs(t.category_list, parsed, "line_no",
                            ["delivered_at", "file_name", "line_number"], bucket)


UNION_CATALOGS_SQL = """
WITH l AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_id, image_name, category_label FROM category_list),
lines AS (
  SELECT f.file_name, f.kind, f.delivered_at, u.pos AS line_number,
         regexp_replace(regexp_replace(u.line, '\\r$', ''), '^\\s+|\\s+$', '', 'g') AS text
  FROM list_files f, LATERAL (SELECT unnest(string_split(f.content, chr(10))) AS line,
                                     generate_subscripts(string_split(f.content, chr(10)), 1) AS pos) u),
parsed AS (
  SELECT *, regexp_split_to_array(text, '\\s+') AS fields FROM lines
  WHERE line_number > 2 AND length(text) > 0 AND kind = 'category'),
r AS (
  SELECT fields[1] AS image_name, TRY_CAST(fields[2] AS INTEGER) AS category_label, delivered_at, file_name, line_number
  FROM parsed WHERE len(fields) = 2 AND regexp_matches(fields[2], '^[+-]?[0-9]+$')
    AND TRY_CAST(fields[2] AS INTEGER) IS NOT NULL)
SELECT row_id, image_name, category_label FROM l
UNION ALL
SELECT (SELECT count(*) FROM category_list) + row_number() OVER (ORDER BY delivered_at, file_name, line_number) - 1,
       image_name, category_label FROM r
"""


def stratified_split(spark: SparkSession, data_dir: str, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """70/20/10 split of prepared images, stratified by the class of their first object."""
    return C.stratified_split(prepared_checkpoint(spark, data_dir, C.split_units), seed)


def copy_safe_split(spark: SparkSession, data_dir: str, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """The stratified split for decoded photos, with resized, brighter or newly saved copies of a photo all in one split."""
    return copies.copy_safe_split(Tables(spark, data_dir).photo_pixels, stratified_split(spark, data_dir, seed))


STRATIFIED_SPLIT_CTE = PREPARED_CTE + """,
split_units AS (SELECT image_name, category_label FROM prepared WHERE object_idx = 0),
split_ranked AS (
  SELECT image_name, category_label,
         row_number() OVER (PARTITION BY category_label ORDER BY md5('285:' || image_name), image_name) AS rk,
         count(*) OVER (PARTITION BY category_label) AS n
  FROM split_units),
split AS (
  SELECT image_name, category_label,
         CASE WHEN rk <= (n + 5) // 10 THEN 'test' WHEN rk <= (3 * n + 5) // 10 THEN 'valid' ELSE 'train' END AS split
  FROM split_ranked)
"""

STRATIFIED_SPLIT_SQL = f"WITH {STRATIFIED_SPLIT_CTE} SELECT * FROM split"


def split_summary(spark: SparkSession, data_dir: str, seed: int = C.DEFAULT_SEED) -> DataFrame:
    """Images per class and split with their share of the class."""
    return C.split_summary(stratified_split(spark, data_dir, seed))


SPLIT_SUMMARY_SQL = f"""
WITH {STRATIFIED_SPLIT_CTE}
SELECT category_label, split, count(*) AS n_images,
       count(*) / sum(count(*)) OVER (PARTITION BY category_label) AS share
FROM split GROUP BY category_label, split
"""
