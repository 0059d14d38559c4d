"""Training-run bookkeeping over the checkpoint table: newest checkpoint per model, and which to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort.sources.tables import read_table


def latest_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: the run with the largest numeric run_id, and its checkpoint with the largest step.

    One hash aggregate: ``max_by`` over (run number, step) picks both at once,
    and rows listed twice cannot change a maximum.
    """
    ckpt = read_table(spark, data_dir, "checkpoints")
    order = F.struct(F.col("run_id").cast("decimal(38,0)").alias("_run"), F.col("step"))
    best = ckpt.groupBy("model").agg(F.max_by(F.struct("run_id", "step", "path", "saved_at"), order).alias("_b"))
    return best.select("model", "_b.run_id", "_b.step", "_b.path", "_b.saved_at")


def prune_checkpoints(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each distinct (run_id, step) with keep = true for the run's k largest steps."""
    ckpt = read_table(spark, data_dir, "checkpoints").dropDuplicates(["run_id", "step"])
    # A run has one row per saved step, so a window per run stays small.
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("step").desc()))
    return ckpt.select("run_id", "step", "path", (rank <= F.lit(k)).alias("keep"))


LATEST_CHECKPOINTS_SQL = """
SELECT model, arg_max(run_id, (CAST(run_id AS HUGEINT), step)) AS run_id,
       arg_max(step, (CAST(run_id AS HUGEINT), step)) AS step,
       arg_max(path, (CAST(run_id AS HUGEINT), step)) AS path,
       arg_max(saved_at, (CAST(run_id AS HUGEINT), step)) AS saved_at
FROM checkpoints GROUP BY model
"""

PRUNE_CHECKPOINTS_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, step) run_id, step, path FROM checkpoints)
SELECT run_id, step, path, row_number() OVER (PARTITION BY run_id ORDER BY step DESC) <= 5 AS keep FROM d
"""
