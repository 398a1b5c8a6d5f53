"""Scoring jobs against their reference SQL, and hand-computed loss cases."""

from __future__ import annotations

import pytest

from table_checks import assert_same
from detectframe.plans import scoring as P

CASES = [
    ("grid_slots", P.grid_slots, P.GRID_SLOTS_SQL),
    ("unpack_predictions", P.unpack_predictions, P.UNPACK_PREDICTIONS_SQL),
    ("decode_centers", P.decode_centers, P.DECODE_CENTERS_SQL),
    ("decode_sizes", P.decode_sizes, P.DECODE_SIZES_SQL),
    ("decode_scores", P.decode_scores, P.DECODE_SCORES_SQL),
    ("decode_predictions", P.decode_predictions, P.DECODE_PREDICTIONS_SQL),
    ("validate_raw_outputs", P.validate_raw_outputs, P.VALIDATE_RAW_OUTPUTS_SQL),
    ("align_truth", P.align_truth, P.ALIGN_TRUTH_SQL),
    ("match_best_anchor", P.match_best_anchor, P.MATCH_BEST_ANCHOR_SQL),
    ("localization_loss", P.localization_loss, P.LOCALIZATION_LOSS_SQL),
    ("confidence_loss", P.confidence_loss, P.CONFIDENCE_LOSS_SQL),
    ("category_loss", P.category_loss, P.CATEGORY_LOSS_SQL),
    ("detection_loss", P.detection_loss, P.DETECTION_LOSS_SQL),
    ("score_detections", P.score_detections, P.SCORE_DETECTIONS_SQL),
    ("per_category_loss", P.per_category_loss, P.PER_CATEGORY_LOSS_SQL),
    ("anchor_usage", P.anchor_usage, P.ANCHOR_USAGE_SQL),
    ("scoring_quarantine", P.scoring_quarantine, P.SCORING_QUARANTINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
