"""Keeping prepared data current after deliveries: the published boxes and the split of new photos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectframe.operators import annotations as A
from detectframe.operators import catalog as C
from detectframe.operators import ingest as IG
from detectframe.plans.catalog import STRATIFIED_SPLIT_CTE, stratified_split
from detectframe.plans.ingestion import INGEST_LIST_DELIVERIES_SQL
from detectframe.plans.preparation import unnumbered_boxes
from detectframe.plans.sql import key_sql
from detectframe.session import data_name, finish_run, newest_run, run_stamp, state_path
from detectframe.sources.tables import Tables


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """The boxes published last under a folder."""
    current = newest_run(spark, folder)
    if current is None:
        raise ValueError(f"nothing is published in {folder}")
    return spark.read.parquet(f"{current}/boxes")


def publish(spark: SparkSession, folder: str, boxes: DataFrame, left_out: DataFrame | None = None) -> None:
    """Replace what readers of ``folder`` get, once everything is written; earlier versions stay on disk."""
    root = f"{folder}/{run_stamp()}"
    boxes.write.mode("errorifexists").parquet(f"{root}/boxes")
    if left_out is not None:
        left_out.write.mode("errorifexists").parquet(f"{root}/left_out")
    finish_run(spark, root)


def refresh_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the boxes of the lists with all deliveries merged in, and return what readers then find.

    The folder is ``out_dir`` or ``<work dir>/refresh_dataset/<name of the data folder>``.  The first run publishes
    the lists without deliveries beforehand, so readers have a version while the new one is built.  ``left_out``
    beside the boxes names the catalog rows that gave none, with the reason.
    """
    t = Tables(spark, data_dir)
    folder = state_path(spark, f"refresh_dataset/{data_name(data_dir)}", out_dir)
    if newest_run(spark, folder) is None:
        publish(spark, folder, unnumbered_boxes(spark, data_dir))
    catalog = IG.ingest(t.list_files, t.category_list, t.box_list).select(*IG.CATALOG_COLUMNS).checkpoint()
    publish(spark, folder, A.labelled_boxes(catalog, t.photo_files), A.unusable_rows(catalog, t.photo_files))
    return read_published(spark, folder)


REFRESH_DATASET_SQL = f"""
WITH catalog AS ({INGEST_LIST_DELIVERIES_SQL}),
c AS (
  SELECT {key_sql('image_name')} AS image_name, category_label, x_1, y_1, x_2, y_2, 608e0 / height AS s,
         (608e0 - width * (608e0 / height)) / 2e0 AS off
  FROM catalog JOIN photo_files ON image_path = image_name
  WHERE category_label IS NOT NULL AND x_1 IS NOT NULL AND y_1 IS NOT NULL AND x_2 IS NOT NULL AND y_2 IS NOT NULL
    AND height IS NOT NULL AND width IS NOT NULL)
SELECT image_name, category_label, ((x_1 * s + off) / 608e0 + (x_2 * s + off) / 608e0) / 2e0 AS center_x,
       ((y_1 * s) / 608e0 + (y_2 * s) / 608e0) / 2e0 AS center_y,
       (x_2 * s + off) / 608e0 - (x_1 * s + off) / 608e0 AS width_x, (y_2 * s) / 608e0 - (y_1 * s) / 608e0 AS width_y
FROM c
"""


def extend_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The split after deliveries: photos already placed keep theirs, new ones fill up what their class lacks."""
    boxes = refresh_dataset(spark, data_dir, out_dir)
    units = boxes.groupBy("image_name").agg(F.min("category_label").alias("category_label"))
    return C.extend_split(units, stratified_split(spark, data_dir).select("image_name", "split"))


EXTEND_SPLIT_SQL = f"""
WITH {STRATIFIED_SPLIT_CTE}, refreshed AS ({REFRESH_DATASET_SQL}),
units AS (SELECT image_name, min(category_label) AS category_label FROM refreshed GROUP BY image_name),
placed AS (SELECT u.*, s.split FROM units u LEFT JOIN split s USING (image_name)),
counts AS (SELECT category_label, count(*) AS n, count(*) FILTER (WHERE split = 'test') AS t,
                  count(*) FILTER (WHERE split = 'valid') AS v FROM placed GROUP BY category_label),
room AS (SELECT category_label, greatest(0, (n + 5) // 10 - t) AS test, greatest(0, (3 * n + 5) // 10 - (n + 5) // 10 - v) AS valid FROM counts),
added AS (SELECT *, row_number() OVER (PARTITION BY category_label ORDER BY md5('285:' || image_name), image_name) AS rk
          FROM placed WHERE split IS NULL)
SELECT image_name, category_label, false AS is_new, split FROM placed WHERE split IS NOT NULL
UNION ALL
SELECT image_name, category_label, true, CASE WHEN rk <= test THEN 'test' WHEN rk <= test + valid THEN 'valid' ELSE 'train' END
FROM added JOIN room USING (category_label)
"""
