"""Reference SQL building blocks (DuckDB dialect) shared by the jobs' own SQL.

Each job module states what it returns as a SQL text over the stored tables,
registered as views under their table names.  Tests run that text in DuckDB
and compare it with the Spark job.  Literals are written as ``608e0`` and
``2e0`` so that they are doubles, not decimals, and every formula keeps the
same order of operations as the Spark expressions.
"""

from __future__ import annotations


def key_sql(col: str) -> str:
    """The normalized image key of a raw path column."""
    head = f"(CASE WHEN strpos({col}, '/') > 0 THEN substr({col}, strpos({col}, '/')) ELSE {col} END)"
    return f"regexp_replace({head}, '([^/])\\.[^./]*$', '\\1')"


# Prepared center boxes: valid label and corner pairs of photos with a known
# shape, corners moved to the 608 x 608 squared photo, then center form.
PREPARED_CTE = f"""
prep_c AS (
  SELECT image_name, category_label, line_no FROM category_list
  WHERE category_label BETWEEN 1 AND 50),
prep_b AS (
  SELECT image_name, x_1, y_1, x_2, y_2, line_no FROM box_list
  WHERE x_1 IS NOT NULL AND y_1 IS NOT NULL AND x_2 IS NOT NULL AND y_2 IS NOT NULL),
prep_p AS (
  SELECT image_path, height, width FROM photo_files
  WHERE height IS NOT NULL AND width IS NOT NULL AND height > 0),
prep_pairs AS (
  SELECT {key_sql('prep_c.image_name')} AS image_name, prep_c.category_label,
         prep_c.line_no AS cl, prep_b.line_no AS bl,
         prep_b.x_1, prep_b.y_1, prep_b.x_2, prep_b.y_2,
         608e0 / prep_p.height AS s,
         (608e0 - prep_p.width * (608e0 / prep_p.height)) / 2e0 AS off
  FROM prep_c JOIN prep_b ON prep_c.image_name = prep_b.image_name
  JOIN prep_p ON prep_p.image_path = prep_c.image_name),
prepared AS (
  SELECT image_name,
         CAST(row_number() OVER (PARTITION BY image_name ORDER BY cl, bl) - 1 AS INTEGER) AS object_idx,
         category_label,
         ((x_1 * s + off) / 608e0 + (x_2 * s + off) / 608e0) / 2e0 AS center_x,
         ((y_1 * s) / 608e0 + (y_2 * s) / 608e0) / 2e0 AS center_y,
         (x_2 * s + off) / 608e0 - (x_1 * s + off) / 608e0 AS width_x,
         (y_2 * s) / 608e0 - (y_1 * s) / 608e0 AS width_y
  FROM prep_pairs)
"""

# The 50 labels with most category rows, ties to the lower label.
TOP_CATEGORIES_CTE = """
top_categories AS (
  SELECT category_label FROM (
    SELECT category_label, count(*) AS n FROM category_list
    WHERE category_label IS NOT NULL GROUP BY category_label)
  ORDER BY n DESC, category_label LIMIT 50)
"""
