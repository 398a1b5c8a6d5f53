"""Training-run jobs: clean log, epoch loss curves, checkpoints, run lineage, schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from detectframe.operators import trainlog as TL
from detectframe.sources.tables import Tables


def dedupe_train_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log with one row per batch, the last one emitted."""
    return TL.dedupe_train_log(Tables(spark, data_dir).train_log)


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, epoch and split: batch-size-weighted mean losses of the clean log."""
    return TL.loss_history(TL.dedupe_train_log(Tables(spark, data_dir).train_log))


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs where a run would save a checkpoint (strictly best validation loss so far)."""
    return TL.best_checkpoints(loss_history(spark, data_dir))


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's resumed-from chain with the epochs every ancestor logged."""
    t = Tables(spark, data_dir)
    return TL.run_lineage(t.runs, t.train_log)


DEDUPE_CTE = """
keyed AS (
  SELECT run_id, epoch, split, batch_idx, max(log_id) AS last_id, CAST(count(*) AS INTEGER) AS n_copies,
         count(DISTINCT log_id) >= 2 AS relogged
  FROM train_log GROUP BY run_id, epoch, split, batch_idx),
dedup AS (
  SELECT DISTINCT k.run_id, k.epoch, k.split, k.batch_idx, t.log_id, t.batch_size, t.loc_loss, t.conf_loss,
         t.cat_loss, t.total_loss, k.n_copies, k.relogged
  FROM keyed k JOIN train_log t ON t.log_id = k.last_id)
"""

DEDUPE_TRAIN_LOG_SQL = f"WITH {DEDUPE_CTE} SELECT * FROM dedup"

HISTORY_CTE = DEDUPE_CTE + """,
history AS (
  SELECT run_id, epoch, split, CAST(count(*) AS INTEGER) AS n_batches, sum(batch_size) AS n_images,
    sum(batch_size * loc_loss) / sum(batch_size) FILTER (WHERE loc_loss IS NOT NULL) AS loc_loss,
    sum(batch_size * conf_loss) / sum(batch_size) FILTER (WHERE conf_loss IS NOT NULL) AS conf_loss,
    sum(batch_size * cat_loss) / sum(batch_size) FILTER (WHERE cat_loss IS NOT NULL) AS cat_loss,
    sum(batch_size * total_loss) / sum(batch_size) FILTER (WHERE total_loss IS NOT NULL) AS total_loss
  FROM dedup GROUP BY run_id, epoch, split)
"""

LOSS_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"

BEST_CTE = HISTORY_CTE + """,
v AS (SELECT run_id, epoch, total_loss,
             CASE WHEN total_loss IS NOT NULL AND NOT isnan(total_loss) THEN total_loss END AS num
      FROM history WHERE split = 'valid'),
vb AS (SELECT *, min(num) OVER (PARTITION BY run_id ORDER BY epoch
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best FROM v),
best AS (SELECT run_id, epoch, total_loss, previous_best FROM vb
         WHERE num IS NOT NULL AND (previous_best IS NULL OR num < previous_best))
"""

BEST_CHECKPOINTS_SQL = f"WITH {BEST_CTE} SELECT * FROM best"

RUN_LINEAGE_SQL = """
WITH RECURSIVE chain(run_id, depth, ancestor_id, path) AS (
  SELECT run_id, 0, run_id, [run_id] FROM runs
  UNION ALL
  SELECT c.run_id, c.depth + 1, r.parent_run_id, list_append(c.path, r.parent_run_id)
  FROM chain c JOIN runs r ON r.run_id = c.ancestor_id
  WHERE r.parent_run_id IS NOT NULL AND r.parent_run_id IN (SELECT run_id FROM runs)
    AND NOT list_contains(c.path, r.parent_run_id)),
roots AS (SELECT run_id, arg_max(ancestor_id, depth) AS root_id FROM chain GROUP BY run_id),
ep AS (SELECT run_id, max(epoch) AS max_epoch FROM train_log GROUP BY run_id)
SELECT c.run_id, CAST(c.depth AS INTEGER) AS depth, c.ancestor_id, r.root_id, CAST(e.max_epoch AS INTEGER) AS max_epoch
FROM chain c JOIN roots r USING (run_id) LEFT JOIN ep e ON e.run_id = c.ancestor_id
"""
