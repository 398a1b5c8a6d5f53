"""Scoring jobs: unpack and decode detector outputs, match them to truth, sum the loss.

Every job reads ``raw_outputs`` with its run's layout (grid, anchors, classes)
and, where truth is needed, the grid targets of the prepared boxes.  Two
scopes are used:

* *unpack scope*: outputs whose length fits their run (NaN values allowed);
  decoding, truth alignment and matching work here.  Slots whose decoded box
  is NaN never match.
* *score scope*: outputs of the right length without any NaN; the loss jobs
  and the whole scoring job work here.

The whole scoring job writes per-output losses and the quarantined outputs
into a new run folder under the work folder and returns the losses read back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from detectframe.functions import activations as ACT
from detectframe.functions.keys import normalize_key
from detectframe.operators import annotations as A
from detectframe.operators import loss as L
from detectframe.operators import predictions as PR
from detectframe.plans.sql import PREPARED_CTE, key_sql
from detectframe.session import finish_stage, output_path
from detectframe.sources import anchors as AN
from detectframe.sources.tables import Tables

KEEP = ["run_id", "image_name", "epoch"]


def normalized_anchors(t: Tables) -> DataFrame:
    """Valid anchors of every anchor file, as fractions of the image."""
    return AN.normalize_anchors(AN.read_anchors(t.anchor_files))


def layout_outputs(spark: SparkSession, data_dir: str, with_anchors: bool = True) -> DataFrame:
    """Raw outputs joined to their run's layout (and anchor sizes)."""
    t = Tables(spark, data_dir)
    layout = PR.run_layout(t.runs, normalized_anchors(t) if with_anchors else None)
    return PR.with_layout(t.raw_outputs, layout)


def _grids(spark: SparkSession, data_dir: str) -> list[int]:
    """Grid sizes of the runs: a handful of values, read from the small runs table."""
    runs = PR.run_layout(Tables(spark, data_dir).runs)
    return [r.grid for r in runs.select("grid").distinct().collect()]


def scoped_outputs(spark: SparkSession, data_dir: str, scope: str = "unpack") -> DataFrame:
    """Layout-joined outputs of the unpack scope (right length) or the score scope (also no NaN)."""
    o = PR.output_checks(layout_outputs(spark, data_dir)).where(F.col("length_ok") & F.col("anchors_ok"))
    if scope == "score":
        o = o.where(~F.col("has_nan"))
    return o


def scored_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared boxes of the images that have outputs; the lists are cut down to those before any other step."""
    t = Tables(spark, data_dir)
    return boxes_of_scored(t, t.raw_outputs)


def boxes_of_scored(t: Tables, outputs: DataFrame) -> DataFrame:
    """Prepared boxes of the images that ``outputs`` names."""
    scored = outputs.select(F.col("image_name").alias("scored_name")).distinct()
    only = lambda df, name: df.join(scored, normalize_key(name) == F.col("scored_name"), "left_semi")
    return A.prepare_boxes(only(t.category_list, "image_name"), only(t.box_list, "image_name"), only(t.photo_files, "image_path"))


def evaluated_outputs(spark: SparkSession, data_dir: str, scope: str = "unpack",
                      truth: DataFrame | None = None) -> DataFrame:
    """Each output decoded, matched and marked in its own row (see ``loss.evaluate_outputs``)."""
    o = scoped_outputs(spark, data_dir, scope)
    if truth is None:
        truth = L.truth_cells(scored_boxes(spark, data_dir), _grids(spark, data_dir))
    return L.evaluate_outputs(L.attach_truth(o, truth), keep=KEEP)


# ---------------------------------------------------------------- slots


def grid_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot of every output with its cell offsets and anchor (length not checked)."""
    return PR.grid_slots(layout_outputs(spark, data_dir, with_anchors=False))


def unpack_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each output of the right length as one row per slot with raw box, confidence and class logits.

    Written as ``slots``, beside the outputs left out for a wrong length with both
    lengths as ``rejected``, into a new run folder under ``out_dir`` (default
    ``<work dir>/unpack_predictions``).
    """
    root = output_path(spark, "unpack_predictions", out_dir)
    unpack_rejections(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/rejected")
    slots = PR.unpack_predictions(layout_outputs(spark, data_dir, with_anchors=False))
    (slots.select("output_id", "cell_y", "cell_x", "anchor_idx", "t_x", "t_y", "t_w", "t_h", "t_conf", "class_logits")
     .write.mode("errorifexists").parquet(f"{root}/slots"))
    return finish_stage(spark, "unpack_predictions", root, "slots")


def unpack_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs left out of unpacking for a wrong length, with both lengths."""
    o = PR.output_checks(layout_outputs(spark, data_dir, with_anchors=False))
    return o.where(~F.col("length_ok")).select("output_id", "run_id", "expected_length", "actual_length")


def decoded_slots(spark: SparkSession, data_dir: str, sizes: bool = True) -> DataFrame:
    """Slots decoded in place; without ``sizes``, also those of runs whose anchor file can't be used."""
    o = layout_outputs(spark, data_dir)
    o = o.where("anchors_ok") if sizes else o
    return PR.decode_columns(PR.unpack_predictions(o, extra=["grid", "anchor_w", "anchor_h"]))


def decode_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center of every slot as a fraction of the image, inside its own cell."""
    return decoded_slots(spark, data_dir, sizes=False).select("output_id", "cell_y", "cell_x", "anchor_idx", "pred_x", "pred_y")


def decode_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root width and height of every slot around its anchor, clipped to [0, 1] before the root."""
    return decoded_slots(spark, data_dir).select("output_id", "cell_y", "cell_x", "anchor_idx",
                                                 "pred_sqrt_w", "pred_sqrt_h")


def decode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence and class probabilities of every slot."""
    return decoded_slots(spark, data_dir, sizes=False).select("output_id", "cell_y", "cell_x", "anchor_idx",
                                                              "pred_conf", "class_probs")


def decode_predictions(spark: SparkSession, data_dir: str, min_conf: float = 0.5) -> DataFrame:
    """Confident detections: center, size, confidence and most probable class."""
    return PR.keep_confident(decoded_slots(spark, data_dir), min_conf)


def validate_raw_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid or superseded output with its reason and lengths."""
    t = Tables(spark, data_dir)
    keys = t.photo_files.select(normalize_key("image_path").alias("image_name"))
    return PR.validate_raw_outputs(t.raw_outputs, PR.run_layout(t.runs), keys)


# ---------------------------------------------------------------- matching


def align_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot with the truth of its own cell, or NULL truth."""
    o = PR.output_checks(layout_outputs(spark, data_dir)).where("length_ok")
    truth = L.truth_cells(scored_boxes(spark, data_dir), _grids(spark, data_dir))
    j = L.attach_truth(o, truth)
    g, a = F.col("grid"), F.col("n_anchors")
    tmap = F.map_from_entries(F.transform("cells", lambda c: F.struct(
        (c["cell_y"] * g + c["cell_x"]).alias("k"), c.alias("v"))))
    slots = F.transform(F.sequence(F.lit(0), g * g * a - 1), lambda s: F.struct(
        F.floor(s / (a * g)).cast("int").alias("cell_y"), F.pmod(F.floor(s / a), g).cast("int").alias("cell_x"),
        F.pmod(s, a).cast("int").alias("anchor_idx")))
    rows = j.select("output_id", "grid", tmap.alias("tmap"), F.inline(slots))
    t = F.try_element_at("tmap", F.col("cell_y") * F.col("grid") + F.col("cell_x"))
    return rows.select("output_id", "cell_y", "cell_x", "anchor_idx", t.isNotNull().alias("has_truth"),
                       t["center_x"].alias("center_x"), t["center_y"].alias("center_y"),
                       t["sqrt_w"].alias("sqrt_w"), t["sqrt_h"].alias("sqrt_h"),
                       t["category_label"].alias("category_label"))


def matched_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.matched_slots(evaluated_outputs(spark, data_dir, "unpack"), keep=KEEP)


def match_best_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots of occupied cells with their overlap and whether they are responsible."""
    return matched_slots(spark, data_dir).select("output_id", "cell_y", "cell_x", "anchor_idx", "iou",
                                                 "responsible", "n_tied")


def output_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.output_losses(evaluated_outputs(spark, data_dir, "score"), keep=KEEP)


def localization_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored output, the localization term."""
    return output_losses(spark, data_dir).select("output_id", "loc_loss")


def confidence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored output, the confidence term."""
    return output_losses(spark, data_dir).select("output_id", "conf_loss")


def category_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored output, the category term."""
    return output_losses(spark, data_dir).select("output_id", "cat_loss")


def detection_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three terms and their total summed per run and epoch, with the number of outputs."""
    return L.sum_per_epoch(output_losses(spark, data_dir))


def score_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole scoring job: quarantine, truth, decode, match, per-output loss.

    Writes into a new run folder under ``out_dir`` (default ``<work dir>/score_detections``):
    ``truth`` (targets per scored image and grid), ``quarantine`` (outputs of a wrong length or with
    NaN, with the reason) and ``losses`` (one row per scored output).
    """
    root = output_path(spark, "score_detections", out_dir)
    scoring_quarantine(spark, data_dir).write.mode("errorifexists").parquet(f"{root}/quarantine")
    checked = PR.output_checks(layout_outputs(spark, data_dir))
    scoped = checked.where(F.col("length_ok") & ~F.col("has_nan") & F.col("anchors_ok"))
    L.truth_cells(scored_boxes(spark, data_dir), _grids(spark, data_dir)).write.mode("errorifexists").parquet(f"{root}/truth")
    truth = spark.read.parquet(f"{root}/truth")
    evaluated = L.evaluate_outputs(L.attach_truth(scoped, truth), keep=KEEP)
    losses = L.output_losses(evaluated, keep=KEEP)
    losses.write.mode("errorifexists").parquet(f"{root}/losses")
    return finish_stage(spark, "score_detections", root, "losses").select(
        "output_id", "run_id", "image_name", "epoch", "n_responsible", "loc_loss", "conf_loss",
        "cat_loss", "total_loss")


def scoring_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw outputs the scoring job leaves out, with the reason and both lengths.

    Reasons: ``wrong_length`` (the flat output does not fit the run's layout),
    ``nan_value`` (a NaN anywhere in it), ``no_anchors`` (the run's anchor file
    gives fewer anchors than the run uses).  An output can have several.
    """
    return left_out(PR.output_checks(layout_outputs(spark, data_dir)))


def left_out(checked: DataFrame) -> DataFrame:
    """Checked outputs that can't be scored, one row for each reason."""
    bad = F.array_compact(F.array(F.when(~F.col("length_ok"), F.lit("wrong_length")),
                                  F.when(F.col("has_nan"), F.lit("nan_value")),
                                  F.when(~F.col("anchors_ok"), F.lit("no_anchors"))))
    return checked.select("output_id", "run_id", "image_name", "epoch", F.explode(bad).alias("reason"),
                          "expected_length", "actual_length")


def per_category_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss contributions of responsible slots per run and true category."""
    return L.category_breakdown(matched_slots(spark, data_dir))


def anchor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and anchor: how often it is responsible, how often tied, and its mean overlap."""
    o = scoped_outputs(spark, data_dir, "unpack")
    runs = o.select("run_id", "n_anchors").distinct()
    anchor_slots = runs.select("run_id", F.explode(F.sequence(F.lit(0), F.col("n_anchors") - 1))
                               .alias("anchor_idx")).withColumn("anchor_idx", F.col("anchor_idx").cast("int"))
    return L.anchor_usage(matched_slots(spark, data_dir), anchor_slots)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _sig(x: str) -> str:
    e = f"exp(-abs({x}))"
    return f"(CASE WHEN {x} >= 0 THEN 1e0 / (1e0 + {e}) ELSE {e} / (1e0 + {e}) END)"


_K = repr(ACT.LOGISTIC_CDF_FACTOR / math.sqrt(ACT.SIZE_VARIANCE))
_SPREAD = repr(math.sqrt(ACT.SIZE_VARIANCE / (2.0 * math.pi)))
_TWO_V = repr(2.0 * ACT.SIZE_VARIANCE)


def _size_sql(t: str, p: str) -> str:
    s = _sig(f"CAST({t} AS DOUBLE)")
    hi = f"(least({s} + 1e-1, 1e0) - {p})"
    lo = f"(greatest({s} - 1e-1, 0e0) - {p})"
    z = f"({_sig(f'{_K} * {hi}')} - {_sig(f'{_K} * {lo}')})"
    raw = f"({p} + {_SPREAD} * (exp(-({lo} * {lo}) / {_TWO_V}) - exp(-({hi} * {hi}) / {_TWO_V})) / {z})"
    return f"sqrt(CASE WHEN isnan({raw}) THEN {raw} ELSE least(greatest({raw}, 0e0), 1e0) END)"


ANCHORS_CTE = r"""
anchor_pieces AS (
  SELECT file_name, list_transform(string_split(split_part(content, chr(10), 1), ','),
                                   lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')) AS pieces
  FROM anchor_files),
anchor_parsed AS (
  SELECT file_name, list_transform(pieces, lambda p: TRY_CAST(p AS DOUBLE)) AS nums,
         list_bool_and(list_transform(pieces, lambda p:
           regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AND len(pieces) % 2 = 0
           AS valid
  FROM anchor_pieces),
anchor_flags AS (
  SELECT *, coalesce(list_bool_or(list_transform(nums, lambda x: x > 1)), false) AS grid_units FROM anchor_parsed),
anchors_read AS (
  SELECT file_name, CAST(i AS INTEGER) AS anchor_idx, nums[2 * i + 1] AS anchor_w, nums[2 * i + 2] AS anchor_h,
         grid_units, valid
  FROM (SELECT *, unnest(range(0, len(nums) // 2)) AS i FROM anchor_flags WHERE valid)
  UNION ALL
  SELECT file_name, NULL, NULL, NULL, grid_units, valid FROM anchor_flags WHERE NOT valid),
anchors AS (
  SELECT file_name, anchor_idx,
         CASE WHEN grid_units THEN anchor_w / 13e0 ELSE anchor_w END AS anchor_w,
         CASE WHEN grid_units THEN anchor_h / 13e0 ELSE anchor_h END AS anchor_h
  FROM anchors_read WHERE valid)
"""

SLOTS_CTE = f"""{ANCHORS_CTE},
layout AS (
  SELECT run_id, CAST(floor(input_size / 32) AS INTEGER) AS grid, n_anchors AS na, n_classes AS nc,
         n_classes + 5 AS depth, anchor_file,
         (SELECT count(*) FROM anchors a WHERE a.file_name = r.anchor_file) >= n_anchors AS anchors_ok
  FROM runs r),
outs AS (
  SELECT o.output_id, o.run_id, o.image_name, o.epoch, o.output, l.grid, l.na, l.nc, l.depth, l.anchor_file,
         l.anchors_ok, len(o.output) = l.grid * l.grid * l.na * l.depth AS length_ok,
         list_count(list_filter(o.output, lambda x: isnan(x))) > 0 AS has_nan
  FROM raw_outputs o JOIN layout l USING (run_id)),
slots AS (
  SELECT output_id, run_id, image_name, epoch, grid, nc, anchor_file, has_nan, anchors_ok,
         CAST(s // (na * grid) AS INTEGER) AS cell_y, CAST((s // na) % grid AS INTEGER) AS cell_x,
         CAST(s % na AS INTEGER) AS anchor_idx,
         output[s * depth + 1] AS t_x, output[s * depth + 2] AS t_y, output[s * depth + 3] AS t_w,
         output[s * depth + 4] AS t_h, output[s * depth + 5] AS t_conf,
         output[s * depth + 6 : s * depth + 5 + nc] AS class_logits
  FROM (SELECT *, unnest(range(0, grid * grid * na)) AS s FROM outs WHERE length_ok)),
decoded AS (
  SELECT s.*,
    ({_sig('CAST(t_x AS DOUBLE)')} + cell_x) / grid AS pred_x,
    ({_sig('CAST(t_y AS DOUBLE)')} + cell_y) / grid AS pred_y,
    {_size_sql('t_w', 'a.anchor_w')} AS pred_sqrt_w,
    {_size_sql('t_h', 'a.anchor_h')} AS pred_sqrt_h,
    {_sig('CAST(t_conf AS DOUBLE)')} AS pred_conf,
    list_transform(class_logits, lambda l: exp(CAST(l AS DOUBLE) - CAST(list_max(class_logits) AS DOUBLE)))
      AS shifted
  FROM slots s JOIN anchors a ON a.file_name = s.anchor_file AND a.anchor_idx = s.anchor_idx
  WHERE s.anchors_ok),
decoded_p AS (
  SELECT * EXCLUDE (shifted), list_transform(shifted, lambda e: e / list_sum(shifted)) AS class_probs
  FROM decoded)
"""

TRUTH_CTE = f"""{PREPARED_CTE},
grids AS (SELECT DISTINCT grid FROM layout),
tgt AS (
  SELECT p.*, g.grid,
         CAST(least(floor(center_y * g.grid), g.grid - 1) AS INTEGER) AS cell_y,
         CAST(least(floor(center_x * g.grid), g.grid - 1) AS INTEGER) AS cell_x
  FROM prepared p, grids g
  WHERE center_x >= 0 AND center_y >= 0 AND width_x >= 0 AND width_y >= 0),
truth AS (
  SELECT image_name, grid, cell_y, cell_x, center_x, center_y, sqrt(width_x) AS sqrt_w, sqrt(width_y) AS sqrt_h,
         category_label
  FROM (SELECT *, row_number() OVER (PARTITION BY image_name, grid, cell_y, cell_x ORDER BY object_idx DESC) AS rn
        FROM tgt) WHERE rn = 1)
"""


def _iou_sql() -> str:
    def corners(c, s):
        return f"(({c} - {s} / 2e0) * d.grid)", f"(({c} + {s} / 2e0) * d.grid)"
    tw, th = "(t.sqrt_w * t.sqrt_w)", "(t.sqrt_h * t.sqrt_h)"
    pw, ph = "(d.pred_sqrt_w * d.pred_sqrt_w)", "(d.pred_sqrt_h * d.pred_sqrt_h)"
    l1, r1 = corners("t.center_x", tw)
    t1, b1 = corners("t.center_y", th)
    l2, r2 = corners("d.pred_x", pw)
    t2, b2 = corners("d.pred_y", ph)
    inter = (f"(greatest(0e0, least({r1}, {r2}) - greatest({l1}, {l2})) * "
             f"greatest(0e0, least({b1}, {b2}) - greatest({t1}, {t2})))")
    a1 = f"(({tw} * d.grid) * ({th} * d.grid))"
    a2 = f"(({pw} * d.grid) * ({ph} * d.grid))"
    return f"(CASE WHEN {a1} + {a2} - {inter} = 0 THEN 0e0 ELSE {inter} / ({a1} + {a2} - {inter}) END)"


MATCH_CTE = f"""{SLOTS_CTE}, {TRUTH_CTE},
paired AS (
  SELECT d.*, t.center_x, t.center_y, t.sqrt_w, t.sqrt_h, t.category_label, {_iou_sql()} AS iou
  FROM decoded_p d JOIN truth t
    ON t.image_name = d.image_name AND t.grid = d.grid AND t.cell_y = d.cell_y AND t.cell_x = d.cell_x
  WHERE NOT (isnan(d.pred_x) OR isnan(d.pred_y) OR isnan(d.pred_sqrt_w) OR isnan(d.pred_sqrt_h))),
matched AS (
  SELECT *, iou = max(iou) OVER (PARTITION BY output_id, cell_y, cell_x) AS responsible
  FROM paired),
matched_t AS (
  SELECT *, CAST(count(*) FILTER (WHERE responsible) OVER (PARTITION BY output_id, cell_y, cell_x) AS INTEGER)
         AS n_tied
  FROM matched)
"""

LOSS_CTE = f"""{MATCH_CTE},
scored AS (SELECT output_id, run_id, image_name, epoch FROM outs WHERE length_ok AND NOT has_nan AND anchors_ok),
conf_all AS (
  SELECT output_id, sum(5e-1 * pred_conf * pred_conf) AS c FROM decoded_p WHERE NOT has_nan GROUP BY output_id),
resp AS (
  SELECT output_id, count(*) AS n,
    sum(5e0 / n_tied * ((pred_x - center_x) * (pred_x - center_x) + (pred_y - center_y) * (pred_y - center_y)
        + (pred_sqrt_w - sqrt_w) * (pred_sqrt_w - sqrt_w) + (pred_sqrt_h - sqrt_h) * (pred_sqrt_h - sqrt_h))) AS loc,
    sum((1e0 - pred_conf) * (1e0 - pred_conf) - 5e-1 * pred_conf * pred_conf) AS conf_corr,
    sum(list_sum(list_transform(class_probs, lambda p, i:
        ((CASE WHEN i = category_label THEN 1e0 ELSE 0e0 END) - p)
        * ((CASE WHEN i = category_label THEN 1e0 ELSE 0e0 END) - p)))) AS cat
  FROM matched_t WHERE responsible AND NOT has_nan GROUP BY output_id),
losses AS (
  SELECT s.output_id, s.run_id, s.image_name, s.epoch, CAST(coalesce(r.n, 0) AS INTEGER) AS n_responsible,
         coalesce(r.loc, 0e0) AS loc_loss, c.c + coalesce(r.conf_corr, 0e0) AS conf_loss,
         coalesce(r.cat, 0e0) AS cat_loss
  FROM scored s JOIN conf_all c USING (output_id) LEFT JOIN resp r USING (output_id))
"""

GRID_SLOTS_SQL = """
WITH layout AS (SELECT run_id, CAST(floor(input_size / 32) AS INTEGER) AS grid, n_anchors AS na FROM runs)
SELECT output_id, CAST(s AS INTEGER) AS slot, CAST(s // (na * grid) AS INTEGER) AS cell_y,
       CAST((s // na) % grid AS INTEGER) AS cell_x, CAST(s % na AS INTEGER) AS anchor_idx
FROM (SELECT o.output_id, l.grid, l.na, unnest(range(0, l.grid * l.grid * l.na)) AS s
      FROM raw_outputs o JOIN layout l USING (run_id))
"""

UNPACK_PREDICTIONS_SQL = f"""
WITH {SLOTS_CTE}
SELECT output_id, cell_y, cell_x, anchor_idx, t_x, t_y, t_w, t_h, t_conf, class_logits FROM slots
"""

DECODE_CENTERS_SQL = f"WITH {SLOTS_CTE} SELECT output_id, cell_y, cell_x, anchor_idx, pred_x, pred_y FROM decoded_p"
DECODE_SIZES_SQL = (f"WITH {SLOTS_CTE} SELECT output_id, cell_y, cell_x, anchor_idx, pred_sqrt_w, pred_sqrt_h "
                    "FROM decoded_p")
DECODE_SCORES_SQL = (f"WITH {SLOTS_CTE} SELECT output_id, cell_y, cell_x, anchor_idx, pred_conf, class_probs "
                     "FROM decoded_p")

DECODE_PREDICTIONS_SQL = f"""
WITH {SLOTS_CTE},
best AS (
  SELECT *, (SELECT min(i) FROM (SELECT unnest(range(1, len(class_probs) + 1)) AS i)
             WHERE class_probs[i] = list_max(class_probs)) AS best_class
  FROM decoded_p WHERE pred_conf >= 5e-1)
SELECT output_id, cell_y, cell_x, anchor_idx, pred_x, pred_y, pred_sqrt_w * pred_sqrt_w AS width,
       pred_sqrt_h * pred_sqrt_h AS height, pred_conf, CAST(best_class AS INTEGER) AS best_class,
       class_probs[best_class] AS best_prob
FROM best
"""

ALIGN_TRUTH_SQL = f"""
WITH {SLOTS_CTE}, {TRUTH_CTE}
SELECT s.output_id, s.cell_y, s.cell_x, s.anchor_idx, t.image_name IS NOT NULL AS has_truth,
       t.center_x, t.center_y, t.sqrt_w, t.sqrt_h, t.category_label
FROM slots s LEFT JOIN truth t
  ON t.image_name = s.image_name AND t.grid = s.grid AND t.cell_y = s.cell_y AND t.cell_x = s.cell_x
WHERE s.anchors_ok
"""

MATCH_BEST_ANCHOR_SQL = f"""
WITH {MATCH_CTE}
SELECT output_id, cell_y, cell_x, anchor_idx, iou, responsible, n_tied FROM matched_t
"""

LOCALIZATION_LOSS_SQL = f"WITH {LOSS_CTE} SELECT output_id, loc_loss FROM losses"
CONFIDENCE_LOSS_SQL = f"WITH {LOSS_CTE} SELECT output_id, conf_loss FROM losses"
CATEGORY_LOSS_SQL = f"WITH {LOSS_CTE} SELECT output_id, cat_loss FROM losses"

SCORE_DETECTIONS_SQL = f"""
WITH {LOSS_CTE}
SELECT output_id, run_id, image_name, epoch, n_responsible, loc_loss, conf_loss, cat_loss,
       loc_loss + conf_loss + cat_loss AS total_loss
FROM losses
"""

DETECTION_LOSS_SQL = f"""
WITH {LOSS_CTE}
SELECT run_id, epoch, count(*) AS n_images, sum(loc_loss) AS loc_loss, sum(conf_loss) AS conf_loss,
       sum(cat_loss) AS cat_loss, sum(loc_loss + conf_loss + cat_loss) AS total_loss
FROM losses GROUP BY run_id, epoch
"""

SCORING_QUARANTINE_SQL = f"""
WITH {SLOTS_CTE},
o AS (SELECT o.*, CAST(l.grid * l.grid * l.na * l.depth AS INTEGER) AS expected_length,
             CAST(len(o.output) AS INTEGER) AS actual_length FROM outs o JOIN layout l USING (run_id)),
r AS (SELECT output_id, run_id, image_name, epoch, expected_length, actual_length, unnest([
        CASE WHEN NOT length_ok THEN 'wrong_length' END, CASE WHEN has_nan THEN 'nan_value' END,
        CASE WHEN NOT anchors_ok THEN 'no_anchors' END]) AS reason FROM o)
SELECT output_id, run_id, image_name, epoch, reason, expected_length, actual_length FROM r WHERE reason IS NOT NULL
"""

PER_CATEGORY_LOSS_SQL = f"""
WITH {MATCH_CTE}
SELECT run_id, category_label, count(*) AS n_slots,
  sum(5e0 / n_tied * ((pred_x - center_x) * (pred_x - center_x) + (pred_y - center_y) * (pred_y - center_y)
      + (pred_sqrt_w - sqrt_w) * (pred_sqrt_w - sqrt_w) + (pred_sqrt_h - sqrt_h) * (pred_sqrt_h - sqrt_h))) AS loc_loss,
  sum((1e0 - pred_conf) * (1e0 - pred_conf)) AS conf_loss,
  sum(list_sum(list_transform(class_probs, lambda p, i:
      ((CASE WHEN i = category_label THEN 1e0 ELSE 0e0 END) - p)
      * ((CASE WHEN i = category_label THEN 1e0 ELSE 0e0 END) - p)))) AS cat_loss
FROM matched_t WHERE responsible GROUP BY run_id, category_label
"""

ANCHOR_USAGE_SQL = f"""
WITH {MATCH_CTE},
used_runs AS (SELECT DISTINCT run_id, na FROM outs WHERE length_ok AND anchors_ok),
slots_all AS (SELECT run_id, CAST(unnest(range(0, na)) AS INTEGER) AS anchor_idx FROM used_runs),
stats AS (
  SELECT run_id, anchor_idx, count(*) AS n_responsible, count(*) FILTER (WHERE n_tied > 1) AS n_tied_slots,
         avg(iou) AS mean_iou
  FROM matched_t WHERE responsible GROUP BY run_id, anchor_idx)
SELECT a.run_id, a.anchor_idx, coalesce(s.n_responsible, 0) AS n_responsible,
       coalesce(s.n_tied_slots, 0) AS n_tied_slots, s.mean_iou
FROM slots_all a LEFT JOIN stats s USING (run_id, anchor_idx)
"""

VALIDATE_RAW_OUTPUTS_SQL = f"""
WITH layout AS (
  SELECT run_id, CAST(floor(input_size / 32) AS INTEGER) AS grid, n_anchors AS na, n_classes + 5 AS depth FROM runs),
o AS (
  SELECT o.*, CAST(l.grid * l.grid * l.na * l.depth AS INTEGER) AS expected_length,
         CAST(len(o.output) AS INTEGER) AS actual_length,
         list_count(list_filter(o.output, lambda x: isnan(x))) > 0 AS has_nan
  FROM raw_outputs o JOIN layout l USING (run_id)),
keys AS (SELECT DISTINCT {key_sql('image_path')} AS image_name FROM photo_files),
latest AS (
  SELECT run_id, image_name, epoch, max({{'t': scored_at, 'i': output_id}}) AS m FROM o GROUP BY ALL),
r AS (
  SELECT o.output_id, o.expected_length, o.actual_length, unnest([
    CASE WHEN o.actual_length <> o.expected_length THEN 'wrong_length' END,
    CASE WHEN o.has_nan THEN 'nan_value' END,
    CASE WHEN o.image_name NOT IN (SELECT image_name FROM keys) THEN 'unknown_image' END,
    CASE WHEN {{'t': o.scored_at, 'i': o.output_id}} <> l.m THEN 'superseded' END]) AS reason
  FROM o JOIN latest l USING (run_id, image_name, epoch))
SELECT output_id, reason, expected_length, actual_length FROM r WHERE reason IS NOT NULL
"""
