"""Matching detector outputs to truth and the three-part detection loss.

Truth is kept as one row per (image, grid) holding the array of its occupied
cells (at most grid x grid entries, usually one or two).  Each output row is
joined to its image's truth row once; from there every step is a projection of
that single row, evaluated as staged array expressions:

1. the slots of the occupied cells are cut out of the flat output,
2. they are decoded (center, root size, confidence, class probabilities),
3. each is compared with the cell's truth by intersection over union,
4. every anchor with the cell's maximal overlap is responsible (ties all count),
5. the loss terms are summed.

The confidence term over *all* slots needs only ``t_conf`` and is summed from
the flat array directly.  So no slot is exploded into a row unless a report
asks for slot rows, and nothing is shuffled after the truth join.

Loss (sums over slots; ``r`` responsible, ``m`` responsible slots of the cell)::

    loc  = sum 5 * (r/m) * (dx^2 + dy^2 + dsqrt_w^2 + dsqrt_h^2)
    conf = sum (0.5*(1 - r) + r) * (r - conf)^2
         = sum_all 0.5*conf^2 + sum_responsible ((1 - conf)^2 - 0.5*conf^2)
    cat  = sum r * sum_class (one_hot - prob)^2
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from detectframe.functions import activations as ACT
from detectframe.operators import targets as TG

# Weight of the localization term and of confidence in slots without an object.
LOC_WEIGHT = 5.0
NOOBJ_WEIGHT = 0.5

CELL_FIELDS = ["cell_y", "cell_x", "center_x", "center_y", "sqrt_w", "sqrt_h", "category_label"]
CELL_TYPE = T.ArrayType(T.StructType([
    T.StructField("cell_y", T.IntegerType()), T.StructField("cell_x", T.IntegerType()),
    T.StructField("center_x", T.DoubleType()), T.StructField("center_y", T.DoubleType()),
    T.StructField("sqrt_w", T.DoubleType()), T.StructField("sqrt_h", T.DoubleType()),
    T.StructField("category_label", T.IntegerType())]))


def truth_cells(prepared: DataFrame, grids: Sequence[int]) -> DataFrame:
    """Per image and grid size, the array of occupied cells with the winning object's truth.

    Objects with a negative center or size are dropped; in a shared cell the
    highest ``object_idx`` wins.  ``grids`` is the (small) set of grid sizes in use.
    """
    g = prepared.withColumn("grid", F.explode(F.array(*[F.lit(int(x)) for x in sorted(set(grids))])))
    t = TG.cell_targets(g, F.col("grid"), keys=["grid", "image_name"])
    cells = F.array_sort(F.collect_list(F.struct(*CELL_FIELDS)))
    return t.groupBy("image_name", "grid").agg(cells.alias("cells"))


def attach_truth(outputs: DataFrame, truth: DataFrame) -> DataFrame:
    """Left-join each layout-joined output to its image's truth cells on (image, grid).

    Spark broadcasts the truth if its size allows; otherwise a shuffle join moves the
    outputs once (adaptive execution splits images scored very often).
    """
    j = outputs.join(truth, ["image_name", "grid"], "left")
    return j.withColumn("cells", F.coalesce(F.col("cells"), F.array().cast(CELL_TYPE)))


def _sq(x: Column) -> Column:
    return x * x


def _box_iou(cx1, cy1, w1, h1, cx2, cy2, w2, h2, extent: Column) -> Column:
    """IoU of two center-form boxes compared as corners in units of ``extent``; 0 for an empty union."""
    def corners(c, s):
        half = s / F.lit(2.0)
        return (c - half) * extent, (c + half) * extent

    l1, r1 = corners(cx1, w1)
    t1, b1 = corners(cy1, h1)
    l2, r2 = corners(cx2, w2)
    t2, b2 = corners(cy2, h2)
    inter = (F.greatest(F.lit(0.0), F.least(r1, r2) - F.greatest(l1, l2))
             * F.greatest(F.lit(0.0), F.least(b1, b2) - F.greatest(t1, t2)))
    a1 = (w1 * extent) * (h1 * extent)
    a2 = (w2 * extent) * (h2 * extent)
    union = a1 + a2 - inter
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def evaluate_outputs(outputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode, match and score each truth-joined output in its own row.

    Input: layout-joined outputs of the right length with ``cells`` attached.
    Output columns: ``output_id``, ``keep`` columns, ``grid``, ``conf_all``
    (sum of 0.5*conf^2 over every slot) and ``cells``: per occupied cell its
    truth, ``max_iou``, ``n_tied`` and ``slots`` (anchor_idx, pred_x, pred_y,
    pred_sqrt_w, pred_sqrt_h, pred_conf, class_probs, iou, nan_box, responsible).
    """
    G, A, D, C = F.col("grid"), F.col("n_anchors"), F.col("depth"), F.col("n_classes")
    keep = list(keep)

    def raw_slot(c: Column, a: Column) -> Column:
        base = ((c["cell_y"] * G + c["cell_x"]) * A + a) * D
        vals = [F.element_at("output", (base + k + 1).cast("int")).alias(n)
                for k, n in enumerate(["t_x", "t_y", "t_w", "t_h", "t_conf"])]
        return F.struct(a.cast("int").alias("anchor_idx"), *vals,
                        F.slice("output", (base + 6).cast("int"), C).alias("class_logits"))

    def truth(c: Column) -> list[Column]:
        return [c[f].alias(f) for f in CELL_FIELDS]

    conf_all = F.aggregate(
        F.sequence(F.lit(0), G * G * A - 1), F.lit(0.0),
        lambda acc, s: acc + F.lit(NOOBJ_WEIGHT) * _sq(ACT.sigmoid(F.element_at("output", (s * D + 5).cast("int")))))
    stage1 = outputs.select(
        "output_id", *keep, "grid", "anchor_w", "anchor_h", conf_all.alias("conf_all"),
        F.transform("cells", lambda c: F.struct(
            *truth(c), F.transform(F.sequence(F.lit(0), A - 1), lambda a: raw_slot(c, a)).alias("slots")))
        .alias("cells"))

    def cells_stage(df: DataFrame, slot_fn) -> DataFrame:
        return df.select("output_id", *keep, "grid", "anchor_w", "anchor_h", "conf_all", F.transform(
            "cells", lambda c: F.struct(*truth(c), F.transform(c["slots"], lambda s: slot_fn(c, s)).alias("slots")))
            .alias("cells"))

    # Decoding in four stages of materialized struct fields: sigmoids and anchor
    # sizes, then size windows and shifted exponentials, then sizes and their
    # normalizer, then the decoded slot.
    def sig(c: Column, s: Column) -> Column:
        i = (s["anchor_idx"] + 1).cast("int")
        return F.struct(s["anchor_idx"].alias("anchor_idx"),
                        *[ACT.sigmoid(s[t]).alias(t) for t in ("t_x", "t_y", "t_w", "t_h", "t_conf")],
                        F.try_element_at("anchor_w", i).cast("double").alias("pw"),
                        F.try_element_at("anchor_h", i).cast("double").alias("ph"),
                        s["class_logits"].alias("class_logits"),
                        F.array_max(s["class_logits"]).cast("double").alias("m"))

    def window(c: Column, s: Column) -> Column:
        hw, lw = ACT.size_window(s["t_w"], s["pw"])
        hh, lh = ACT.size_window(s["t_h"], s["ph"])
        return F.struct(*[s[f].alias(f) for f in ("anchor_idx", "t_x", "t_y", "t_conf", "pw", "ph")],
                        hw.alias("hw"), lw.alias("lw"), hh.alias("hh"), lh.alias("lh"),
                        F.transform(s["class_logits"], lambda x: F.exp(x.cast("double") - s["m"])).alias("e"))

    def sizes(c: Column, s: Column) -> Column:
        return F.struct(*[s[f].alias(f) for f in ("anchor_idx", "t_x", "t_y", "t_conf", "e")],
                        ACT.size_mean(s["hw"], s["lw"], s["pw"]).alias("rw"),
                        ACT.size_mean(s["hh"], s["lh"], s["ph"]).alias("rh"),
                        F.aggregate(s["e"], F.lit(0.0), lambda acc, x: acc + x).alias("tot"))

    def decoded(c: Column, s: Column) -> Column:
        return F.struct(
            s["anchor_idx"].alias("anchor_idx"),
            ((s["t_x"] + c["cell_x"].cast("double")) / G.cast("double")).alias("pred_x"),
            ((s["t_y"] + c["cell_y"].cast("double")) / G.cast("double")).alias("pred_y"),
            F.sqrt(ACT.clip_unit(s["rw"])).alias("pred_sqrt_w"),
            F.sqrt(ACT.clip_unit(s["rh"])).alias("pred_sqrt_h"),
            s["t_conf"].alias("pred_conf"),
            F.transform(s["e"], lambda x: x / s["tot"]).alias("class_probs"))

    stage2 = cells_stage(cells_stage(cells_stage(cells_stage(stage1, sig), window), sizes), decoded)
    return match_cells(stage2.drop("anchor_w", "anchor_h"), keep)


def match_cells(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Overlap, responsibility and ties for decoded occupied cells (stages 3 and 4).

    Input rows: ``output_id``, ``keep`` columns, ``grid``, ``conf_all`` and
    ``cells`` whose ``slots`` hold anchor_idx, pred_x, pred_y, pred_sqrt_w,
    pred_sqrt_h, pred_conf and class_probs.
    """
    G = F.col("grid")
    keep = list(keep)

    def truth(c: Column) -> list[Column]:
        return [c[f].alias(f) for f in CELL_FIELDS]

    def with_iou(c: Column, s: Column) -> Column:
        box = [s["pred_x"], s["pred_y"], s["pred_sqrt_w"], s["pred_sqrt_h"]]
        nan_box = F.coalesce(F.isnan(box[0]) | F.isnan(box[1]) | F.isnan(box[2]) | F.isnan(box[3]), F.lit(True))
        iou = _box_iou(c["center_x"], c["center_y"], _sq(c["sqrt_w"]), _sq(c["sqrt_h"]),
                       box[0], box[1], _sq(box[2]), _sq(box[3]), G.cast("double"))
        return F.struct(*[s[f].alias(f) for f in ["anchor_idx", "pred_x", "pred_y", "pred_sqrt_w",
                                                   "pred_sqrt_h", "pred_conf", "class_probs"]],
                        iou.alias("iou"), nan_box.alias("nan_box"))

    stage3 = decoded.select(
        "output_id", *keep, "grid", "conf_all",
        F.transform("cells", lambda c: F.struct(
            *truth(c), F.transform(c["slots"], lambda s: with_iou(c, s)).alias("slots"))).alias("cells"))

    def cell_max(c: Column) -> Column:
        return F.array_max(F.transform(F.filter(c["slots"], lambda s: ~s["nan_box"]), lambda s: s["iou"]))

    stage4 = stage3.select(
        "output_id", *keep, "grid", "conf_all",
        F.transform("cells", lambda c: F.struct(*truth(c), cell_max(c).alias("max_iou"), c["slots"].alias("slots")))
        .alias("cells"))

    def mark(c: Column, s: Column) -> Column:
        resp = F.coalesce(~s["nan_box"] & (s["iou"] == c["max_iou"]), F.lit(False))
        return F.struct(*[s[f] for f in s_fields], resp.alias("responsible"))

    s_fields = ["anchor_idx", "pred_x", "pred_y", "pred_sqrt_w", "pred_sqrt_h", "pred_conf",
                "class_probs", "iou", "nan_box"]
    stage5 = stage4.select(
        "output_id", *keep, "grid", "conf_all",
        F.transform("cells", lambda c: F.struct(
            *truth(c), c["max_iou"].alias("max_iou"),
            F.size(F.filter(c["slots"], lambda s: ~s["nan_box"] & (s["iou"] == c["max_iou"])))
            .cast("int").alias("n_tied"),
            F.transform(c["slots"], lambda s: mark(c, s)).alias("slots"))).alias("cells"))
    return stage5


def _slot_sum(cells: Column, term) -> Column:
    """Sum of ``term(cell, slot)`` over the responsible slots of every cell."""
    return F.aggregate(cells, F.lit(0.0), lambda acc, c: acc + F.aggregate(
        c["slots"], F.lit(0.0),
        lambda a2, s: a2 + F.when(s["responsible"], term(c, s)).otherwise(F.lit(0.0))))


def loc_term(c: Column, s: Column) -> Column:
    err = (_sq(s["pred_x"] - c["center_x"]) + _sq(s["pred_y"] - c["center_y"])
           + _sq(s["pred_sqrt_w"] - c["sqrt_w"]) + _sq(s["pred_sqrt_h"] - c["sqrt_h"]))
    return F.lit(LOC_WEIGHT) / c["n_tied"].cast("double") * err


def conf_correction(c: Column, s: Column) -> Column:
    p = s["pred_conf"]
    return _sq(F.lit(1.0) - p) - F.lit(NOOBJ_WEIGHT) * _sq(p)


def cat_term(c: Column, s: Column) -> Column:
    errs = F.transform(s["class_probs"], lambda p, i: _sq(
        F.when(i + 1 == c["category_label"], F.lit(1.0)).otherwise(F.lit(0.0)) - p))
    return F.aggregate(errs, F.lit(0.0), lambda a, x: a + x)


def output_losses(evaluated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per output: ``n_responsible``, ``loc_loss``, ``conf_loss``, ``cat_loss``, ``total_loss``."""
    cells = F.col("cells")
    n_resp = F.aggregate(cells, F.lit(0), lambda acc, c: acc + F.size(F.filter(c["slots"], lambda s: s["responsible"])))
    out = evaluated.select(
        "output_id", *keep, n_resp.cast("int").alias("n_responsible"),
        _slot_sum(cells, loc_term).alias("loc_loss"),
        (F.col("conf_all") + _slot_sum(cells, conf_correction)).alias("conf_loss"),
        _slot_sum(cells, cat_term).alias("cat_loss"))
    return out.withColumn("total_loss", F.col("loc_loss") + F.col("conf_loss") + F.col("cat_loss"))


def matched_slots(evaluated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-NaN slot of an occupied cell, with its truth and decoded values."""
    c = evaluated.select("output_id", *keep, F.explode("cells").alias("c"))
    s = c.select("output_id", *keep, *[F.col("c")[f].alias(f) for f in CELL_FIELDS + ["n_tied"]],
                 F.explode(F.col("c")["slots"]).alias("s"))
    return (s.where(~F.col("s")["nan_box"])
            .select("output_id", *keep, *CELL_FIELDS, "n_tied", "s.*").drop("nan_box"))


def category_breakdown(matched: DataFrame) -> DataFrame:
    """Per run and true category, the responsible slots' loss contributions."""
    r = matched.where(F.col("responsible"))
    err = (_sq(F.col("pred_x") - F.col("center_x")) + _sq(F.col("pred_y") - F.col("center_y"))
           + _sq(F.col("pred_sqrt_w") - F.col("sqrt_w")) + _sq(F.col("pred_sqrt_h") - F.col("sqrt_h")))
    onehot_err = F.aggregate(
        F.transform("class_probs", lambda p, i: _sq(
            F.when(i + 1 == F.col("category_label"), F.lit(1.0)).otherwise(F.lit(0.0)) - p)),
        F.lit(0.0), lambda a, x: a + x)
    return r.groupBy("run_id", "category_label").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.sum(F.lit(LOC_WEIGHT) / F.col("n_tied") * err).alias("loc_loss"),
        F.sum(_sq(F.lit(1.0) - F.col("pred_conf"))).alias("conf_loss"),
        F.sum(onehot_err).alias("cat_loss"))


def anchor_usage(matched: DataFrame, anchor_slots: DataFrame) -> DataFrame:
    """Per run and anchor: responsible slots, tied responsible slots and their mean IoU.

    ``anchor_slots`` lists every (run_id, anchor_idx) to report, so unused
    anchors appear with zero counts.
    """
    r = matched.where(F.col("responsible"))
    stats = r.groupBy("run_id", "anchor_idx").agg(
        F.count(F.lit(1)).alias("n_responsible"),
        F.count(F.when(F.col("n_tied") > 1, 1)).alias("n_tied_slots"),
        F.avg("iou").alias("mean_iou"))
    return (anchor_slots.join(stats, ["run_id", "anchor_idx"], "left")
            .select("run_id", "anchor_idx", F.coalesce("n_responsible", F.lit(0)).cast("long").alias("n_responsible"),
                    F.coalesce("n_tied_slots", F.lit(0)).cast("long").alias("n_tied_slots"), "mean_iou"))


def sum_per_epoch(losses: DataFrame) -> DataFrame:
    """Per run and epoch: outputs scored and the summed loss terms (a sum, not a mean)."""
    return losses.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_images"), F.sum("loc_loss").alias("loc_loss"),
        F.sum("conf_loss").alias("conf_loss"), F.sum("cat_loss").alias("cat_loss"),
        F.sum("total_loss").alias("total_loss"))
