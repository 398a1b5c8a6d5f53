"""Objects that detectors find in photos, and their comparison with annotated boxes.

Detections have ``output_id, run_id, image_name, object_idx, category_label, confidence`` and a
center box (``center_x, center_y, width, height``, fractions of the photo).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from detectframe.functions import activations as ACT
from detectframe.functions import geometry as G
from detectframe.operators import predictions as PR
from detectframe.operators.ordering import dense_position, range_bucket, sorted_position

BOX = ["center_x", "center_y", "width", "height"]
CLASS = ["run_id", "category_label"]
DETECTION = ["output_id", "object_idx"]


def overlap(a: list[Column], b: list[Column]) -> Column:
    """Intersection over union of two center boxes; 0 where a size is not a number."""
    return F.nanvl(G.center_iou(*a, *b), F.lit(0.0))


def current_outputs(checked: DataFrame, min_conf: float = 0.5) -> DataFrame:
    """Per run and photo, the latest usable output: ``output_id``, its layout and its confident slots.

    ``checked`` holds outputs with layout and checks (``predictions.output_checks``).  Slots below
    ``min_conf`` are dropped before the outputs are compared, so that little of them is shuffled.
    """
    slots = F.filter(PR.slot_values(), lambda s: ACT.sigmoid(s["t_conf"]) >= min_conf)
    output = F.struct("output_id", "grid", "anchor_w", "anchor_h", slots.alias("slots"))
    return (checked.where("length_ok AND NOT has_nan AND anchors_ok").groupBy("run_id", "image_name")
            .agg(F.max_by(output, F.struct("scored_at", "output_id")).alias("output")).select("run_id", "image_name", "output.*"))


def final_detections(current: DataFrame, min_conf: float = 0.5, max_iou: float = 0.5) -> DataFrame:
    """The most confident of overlapping boxes of the same class, numbered by confidence within each output.

    Boxes are taken by falling confidence, then cell and anchor; one is kept unless it overlaps a kept
    one by more than ``max_iou``.  A group is one class of one output, so the output's slots bound it.
    """
    keys = ["output_id", "run_id", "image_name"]
    slots = current.select(*keys, "grid", "anchor_w", "anchor_h", F.inline("slots"))
    found = PR.keep_confident(PR.decode_columns(slots), min_conf, keep=keys[1:])
    order = [(-F.col("pred_conf")).alias("rank"), "cell_y", "cell_x", "anchor_idx"]
    box = F.struct(*order, F.col("pred_x").alias("center_x"), F.col("pred_y").alias("center_y"), "width", "height")
    boxes = found.groupBy(*keys, F.col("best_class").alias("category_label")).agg(F.sort_array(F.collect_list(box)).alias("boxes"))

    def add(kept: Column, b: Column) -> Column:
        hidden = F.exists(kept, lambda k: overlap([k[c] for c in BOX], [b[c] for c in BOX]) > max_iou)
        return F.when(hidden, kept).otherwise(F.concat(kept, F.array(b)))

    kept = boxes.select(*keys, "category_label", F.inline(F.aggregate("boxes", F.slice("boxes", 1, 0), add)))
    number = F.row_number().over(Window.partitionBy("output_id").orderBy("rank", "cell_y", "cell_x", "anchor_idx")) - 1
    return kept.select(*keys, number.alias("object_idx"), "category_label", (-F.col("rank")).alias("confidence"), *BOX)


def truth_boxes(prepared: DataFrame) -> DataFrame:
    """Annotated boxes with a size above 0, equal ones once: ``image_name, truth_label, truth_idx`` and the box as ``truth_…``."""
    box = [F.col(a).alias(f"truth_{b}") for a, b in zip(("center_x", "center_y", "width_x", "width_y"), BOX)]
    return (prepared.where("width_x > 0 AND width_y > 0")
            .groupBy("image_name", F.col("category_label").alias("truth_label"), *box).agg(F.min("object_idx").alias("truth_idx")))


def matches(detections: DataFrame, truth: DataFrame, min_iou: float = 0.5) -> DataFrame:
    """Pairs of a detection and a truth box of its photo, of any class, that overlap by at least ``min_iou``."""
    iou = overlap([F.col(c) for c in BOX], [F.col(f"truth_{c}") for c in BOX])
    return detections.join(truth, "image_name").withColumn("iou", iou).where(F.col("iou") >= min_iou)


def hits(detections: DataFrame, truth: DataFrame) -> DataFrame:
    """Detections that find a truth box of their class, as ``output_id, object_idx``.

    Each goes for the box it overlaps most; of several at one box, the most confident finds it.
    """
    nearest = (matches(detections, truth).where("category_label = truth_label").groupBy("run_id", "image_name", "category_label", "confidence", *DETECTION)
               .agg(F.max(F.struct("iou", (-F.col("truth_idx")).alias("place"))).alias("nearest")))
    first = F.min(F.struct((-F.col("confidence")).alias("rank"), *DETECTION)).alias("first")
    return nearest.groupBy("run_id", "image_name", "category_label", "nearest.place").agg(first).select(*[f"first.{c}" for c in DETECTION])


def average_precision(detections: DataFrame, truth: DataFrame, scored: DataFrame) -> DataFrame:
    """Per run and class with truth: counts of boxes, detections and hits, and the average precision.

    ``scored`` names the photos each run has an output for.  Precision at a hit is the highest at that
    or any later one.  Ranks are counted in pieces, so a class may hold most detections.
    """
    n_truth = (scored.select("run_id", "image_name").join(truth, "image_name")
               .groupBy("run_id", F.col("truth_label").alias("category_label")).agg(F.count(F.lit(1)).alias("n_truth")))
    found = hits(detections, truth).withColumn("hit", F.lit(True))
    ranked = sorted_position(detections.select(*CLASS, *DETECTION, (-F.col("confidence")).alias("order")), CLASS, ["order", *DETECTION], "rank")
    ranked = ranked.join(found, DETECTION, "left").select(*CLASS, "rank", F.coalesce("hit", F.lit(False)).alias("hit"))
    counts = ranked.groupBy(*CLASS).agg(F.count(F.lit(1)).alias("n_detections"), F.count_if("hit").alias("n_hits"))

    numbered = dense_position(ranked.where("hit"), CLASS, ["rank"], range_bucket("rank"), "earlier_hits")
    precise = numbered.select(*CLASS, "rank", range_bucket("rank").alias("part"), ((F.col("earlier_hits") + 1) / (F.col("rank") + 1)).alias("precision"))
    later_parts = Window.partitionBy(*CLASS).orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    parts = precise.groupBy(*CLASS, "part").agg(F.max("precision").alias("best")).withColumn("later", F.max("best").over(later_parts)).drop("best")
    onwards = Window.partitionBy(*CLASS, "part").orderBy("rank").rowsBetween(0, Window.unboundedFollowing)
    best = precise.withColumn("best", F.max("precision").over(onwards)).join(parts, [*CLASS, "part"])
    total = best.groupBy(*CLASS).agg(F.sum(F.greatest("best", "later")).alias("total"))     # greatest skips nulls
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (n_truth.join(counts, CLASS, "left").join(total, CLASS, "left")
            .select(*CLASS, "n_truth", zero("n_detections"), zero("n_hits"), (F.coalesce("total", F.lit(0.0)) / F.col("n_truth")).alias("average_precision")))


def annotation_votes(detections: DataFrame, truth: DataFrame, scored: DataFrame) -> DataFrame:
    """Per truth box of a scored photo: how many runs confirm it, see another class there, or miss it."""
    seen = (matches(detections, truth).groupBy("image_name", "truth_idx", "run_id")
            .agg(F.max(F.col("category_label") == F.col("truth_label")).alias("confirmed")))
    votes = seen.groupBy("image_name", "truth_idx").agg(F.count_if("confirmed").alias("confirmed"), F.count_if(~F.col("confirmed")).alias("relabelled"))
    runs = scored.groupBy("image_name").agg(F.count(F.lit(1)).alias("n_runs"))
    confirmed, relabelled = (F.coalesce(c, F.lit(0)) for c in ("confirmed", "relabelled"))
    return (truth.join(runs, "image_name").join(votes, ["image_name", "truth_idx"], "left")
            .select("image_name", F.col("truth_idx").alias("object_idx"), F.col("truth_label").alias("category_label"), "n_runs",
                    confirmed.alias("n_confirmed"), relabelled.alias("n_relabelled"), (F.col("n_runs") - confirmed - relabelled).alias("n_missed")))
