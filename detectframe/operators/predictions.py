"""Detector outputs: run layouts, slot unpacking, validation and decoding.

A raw output is one flat FLOAT array per scored image, laid out by cell row,
cell column, anchor, then channel (t_x, t_y, t_w, t_h, t_conf, C class
logits).  A *slot* is one (cell_y, cell_x, anchor).  Each output row carries its
run's layout (grid, anchors, classes and anchor sizes) through a broadcast join
with the small runs table, so every later step is a projection on the output
row itself: unpacking uses ``inline`` over an array built from the output, and
the wide array is never duplicated per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from detectframe.functions import activations as ACT
from detectframe.operators.sizing import MAX_BROADCAST_RUNS, broadcast_if_small

OUTPUT_KEYS = ["output_id", "run_id", "image_name", "epoch"]


def anchor_sets(anchors: DataFrame) -> DataFrame:
    """Normalized anchors (``file_name, anchor_idx, anchor_w, anchor_h``) as arrays per file.

    A file holds a handful of anchors, so each group is small by construction.
    """
    entries = F.array_sort(F.collect_list(F.struct("anchor_idx", "anchor_w", "anchor_h")))
    return (anchors.groupBy("file_name").agg(entries.alias("_e"))
            .select("file_name",
                    F.transform("_e", lambda e: e["anchor_w"]).alias("anchor_w"),
                    F.transform("_e", lambda e: e["anchor_h"]).alias("anchor_h")))


def run_layout(runs: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """Per run: grid ``floor(input_size/32)``, anchors, classes, depth, expected length.

    With ``anchors`` (normalized anchor rows), adds the run's anchor sizes as
    arrays ``anchor_w``, ``anchor_h`` and ``anchors_ok`` (the file gives at
    least ``n_anchors`` anchors).
    """
    grid = F.floor(F.col("input_size") / 32).cast("int")
    lay = runs.select("run_id", "input_size", grid.alias("grid"), "n_anchors", "n_classes", "anchor_file")
    lay = lay.withColumn("depth", (F.col("n_classes") + 5).cast("int")).withColumn(
        "expected_length",
        (F.col("grid") * F.col("grid") * F.col("n_anchors") * F.col("depth")).cast("int"))
    if anchors is not None:
        sets = anchor_sets(anchors)
        lay = (lay.join(sets, lay.anchor_file == sets.file_name, "left").drop("file_name")
               .withColumn("anchors_ok", F.coalesce(F.size("anchor_w") >= F.col("n_anchors"), F.lit(False))))
    return lay


def with_layout(outputs: DataFrame, layout: DataFrame) -> DataFrame:
    """Outputs joined to their run's layout (the runs side is broadcast when its size allows)."""
    return outputs.join(broadcast_if_small(layout, MAX_BROADCAST_RUNS), "run_id")


def output_checks(outputs: DataFrame) -> DataFrame:
    """Adds ``actual_length``, ``length_ok`` and ``has_nan`` to layout-joined outputs."""
    n = F.size("output")
    return (outputs.withColumn("actual_length", n.cast("int"))
            .withColumn("length_ok", F.coalesce(n == F.col("expected_length"), F.lit(False)))
            .withColumn("has_nan", F.coalesce(F.exists("output", lambda x: F.isnan(x)), F.lit(False))))


def superseded_outputs(outputs: DataFrame) -> DataFrame:
    """``output_id`` of outputs replaced by a later scoring of the same run, image and epoch.

    The latest scoring per key is found by an aggregation (partial, map-side),
    so a key scored very many times is never gathered into one task.
    """
    keys = ["run_id", "image_name", "epoch"]
    latest = outputs.groupBy(*keys).agg(F.max(F.struct("scored_at", "output_id")).alias("_latest"))
    j = outputs.select(*keys, "output_id", "scored_at").join(latest, keys)
    return j.where(F.struct("scored_at", "output_id") != F.col("_latest")).select("output_id")


def validate_raw_outputs(outputs: DataFrame, layout: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Every failing output and reason: wrong_length, nan_value, unknown_image, superseded.

    ``known_keys`` holds one column ``image_name`` of catalogued keys.
    """
    o = output_checks(with_layout(outputs, layout))
    thin = o.select("output_id", "run_id", "image_name", "epoch", "scored_at", "expected_length",
                    "actual_length", "length_ok", "has_nan")
    known = known_keys.select("image_name").distinct().withColumn("_known", F.lit(True))
    sup = superseded_outputs(thin).withColumn("_superseded", F.lit(True))
    j = thin.join(known, "image_name", "left").join(sup, "output_id", "left")
    reasons = F.array_compact(F.array(
        F.when(~F.col("length_ok"), F.lit("wrong_length")),
        F.when(F.col("has_nan"), F.lit("nan_value")),
        F.when(F.col("_known").isNull(), F.lit("unknown_image")),
        F.when(F.col("_superseded").isNotNull(), F.lit("superseded")),
    ))
    return j.select("output_id", F.explode(reasons).alias("reason"), "expected_length", "actual_length")


def _slot_struct(s: Column, grid: Column, n_anchors: Column, depth: Column, n_classes: Column,
                 with_values: bool) -> Column:
    a = F.pmod(s, n_anchors)
    cell_x = F.pmod(F.floor(s / n_anchors), grid)
    cell_y = F.floor(s / (n_anchors * grid))
    fields = [s.cast("int").alias("slot"), cell_y.cast("int").alias("cell_y"),
              cell_x.cast("int").alias("cell_x"), a.cast("int").alias("anchor_idx")]
    if with_values:
        base = s * depth
        names = ["t_x", "t_y", "t_w", "t_h", "t_conf"]
        fields += [F.element_at("output", (base + k + 1).cast("int")).alias(nm) for k, nm in enumerate(names)]
        fields.append(F.slice("output", (base + 6).cast("int"), n_classes).alias("class_logits"))
    return F.struct(*fields)


def grid_slots(outputs: DataFrame) -> DataFrame:
    """One row per slot of each layout-joined output, with its cell offsets and anchor."""
    g, a = F.col("grid"), F.col("n_anchors")
    slots = F.transform(F.sequence(F.lit(0), g * g * a - 1),
                        lambda s: _slot_struct(s, g, a, F.col("depth"), F.col("n_classes"), False))
    return outputs.select("output_id", F.inline(slots))


def slot_values() -> Column:
    """All slots of a layout-joined output of the right length, with their raw values, as an array."""
    g, a = F.col("grid"), F.col("n_anchors")
    return F.transform(F.sequence(F.lit(0), g * g * a - 1), lambda s: _slot_struct(s, g, a, F.col("depth"), F.col("n_classes"), True))


def unpack_predictions(outputs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per slot of each layout-joined output of the right length.

    Values pass through unchanged (NaN and extreme logits included).  ``extra``
    names layout or key columns to carry along.
    """
    extra = extra or []
    ok = outputs.where(F.size("output") == F.col("expected_length"))
    return ok.select("output_id", *extra, F.inline(slot_values())).drop("slot")


def decode_columns(slots: DataFrame) -> DataFrame:
    """Adds decoded ``pred_x, pred_y, pred_sqrt_w, pred_sqrt_h, pred_conf, class_probs``.

    Needs ``grid`` and the run's ``anchor_w``/``anchor_h`` arrays on each slot.
    Intermediates (sigmoids, size windows, shifted exponentials) are
    materialized in successive projections, so each is computed once per slot.
    """
    g = F.col("grid")
    i = (F.col("anchor_idx") + 1).cast("int")
    a = slots.select("*", *[ACT.sigmoid(F.col(t)).alias(f"_s{t}") for t in ("t_x", "t_y", "t_w", "t_h", "t_conf")],
                     F.try_element_at("anchor_w", i).cast("double").alias("_pw"),
                     F.try_element_at("anchor_h", i).cast("double").alias("_ph"),
                     F.array_max("class_logits").cast("double").alias("_m"))
    hw, lw = ACT.size_window(F.col("_st_w"), F.col("_pw"))
    hh, lh = ACT.size_window(F.col("_st_h"), F.col("_ph"))
    b = a.select("*", hw.alias("_hw"), lw.alias("_lw"), hh.alias("_hh"), lh.alias("_lh"),
                 F.transform("class_logits", lambda x: F.exp(x.cast("double") - F.col("_m"))).alias("_e"))
    c = b.select("*", ACT.size_mean(F.col("_hw"), F.col("_lw"), F.col("_pw")).alias("_rw"),
                 ACT.size_mean(F.col("_hh"), F.col("_lh"), F.col("_ph")).alias("_rh"),
                 F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x).alias("_tot"))
    out = c.select("*", ((F.col("_st_x") + F.col("cell_x").cast("double")) / g.cast("double")).alias("pred_x"),
                   ((F.col("_st_y") + F.col("cell_y").cast("double")) / g.cast("double")).alias("pred_y"),
                   F.sqrt(ACT.clip_unit(F.col("_rw"))).alias("pred_sqrt_w"),
                   F.sqrt(ACT.clip_unit(F.col("_rh"))).alias("pred_sqrt_h"),
                   F.col("_st_conf").alias("pred_conf"),
                   F.transform("_e", lambda x: x / F.col("_tot")).alias("class_probs"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def best_class(probs: Column) -> Column:
    """1-based position of the largest probability (ties to the lower class) and its value."""
    entries = F.transform(probs, lambda p, i: F.struct(p.alias("p"), (-i).alias("neg_i")))
    top = F.array_max(entries)
    return F.struct((-top["neg_i"] + 1).cast("int").alias("best_class"), top["p"].alias("best_prob"))


def keep_confident(decoded: DataFrame, min_conf: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded slots with ``pred_conf >= min_conf`` with sizes squared, the best class and the ``keep`` columns."""
    bc = best_class(F.col("class_probs"))
    return (decoded.where((F.col("pred_conf") >= F.lit(min_conf)) & ~F.isnan("pred_conf"))
            .select("output_id", *keep, "cell_y", "cell_x", "anchor_idx", "pred_x", "pred_y",
                    (F.col("pred_sqrt_w") * F.col("pred_sqrt_w")).alias("width"),
                    (F.col("pred_sqrt_h") * F.col("pred_sqrt_h")).alias("height"),
                    "pred_conf", bc["best_class"].alias("best_class"), bc["best_prob"].alias("best_prob")))

