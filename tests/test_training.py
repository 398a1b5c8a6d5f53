"""Training-log jobs against their reference SQL, and made-up restart and lineage cases."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import assert_same
from detectframe.plans import training as P

CASES = [
    ("dedupe_train_log", P.dedupe_train_log, P.DEDUPE_TRAIN_LOG_SQL),
    ("loss_history", P.loss_history, P.LOSS_HISTORY_SQL),
    ("best_checkpoints", P.best_checkpoints, P.BEST_CHECKPOINTS_SQL),
    ("run_lineage", P.run_lineage, P.RUN_LINEAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, sf):
    from table_checks import scale_dir
    d = scale_dir(sf)
    assert_same(job(spark, d), sql, d)


LOG_SCHEMA = ("log_id long, run_id long, epoch int, split string, batch_idx int, batch_size int, "
              "loc_loss double, conf_loss double, cat_loss double, total_loss double, logged_at timestamp")
