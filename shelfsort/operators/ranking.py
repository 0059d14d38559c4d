"""Deterministic randomness and global ordering without a single-task window.

An unpartitioned ``row_number()`` puts every row in one task.  Instead rows are
split into buckets that are monotone in the sort key, numbered inside each
bucket with a partitioned window, and shifted by the row count of all earlier
buckets (a table with one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_U53 = float(2**53)


def unit_hash(*cols: Column) -> Column:
    """A uniform value in [0, 1) derived from md5 of the columns; the same in any partitioning."""
    text = F.concat_ws("\x1f", *[c.cast("string") for c in cols])
    # First 13 hex digits of md5 are 52 random bits.
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / F.lit(float(16**13))


def hash_bucket(u: Column, n_buckets: int) -> Column:
    """Bucket of a unit hash; monotone in ``u``."""
    return F.least(F.floor(u * n_buckets), F.lit(n_buckets - 1)).cast("int")


def global_positions(
    df: DataFrame,
    order_cols: list[str],
    bucket_col: Column,
    partition_cols: list[str] | None = None,
    out_col: str = "position",
) -> DataFrame:
    """Add a 0-based position of each row in ``order_cols`` order within ``partition_cols``.

    ``bucket_col`` must be non-decreasing in the order, so that sorting by
    (bucket, order) equals sorting by order.  Positions are exact and dense.
    """
    part = list(partition_cols or [])
    with_bucket = df.withColumn("_bucket", bucket_col)
    counts = with_bucket.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: a small table, so an unpartitioned window over it is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    within = Window.partitionBy(*part, "_bucket").orderBy(*[F.col(c) for c in order_cols])
    ranked = with_bucket.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(F.broadcast(offsets), [*part, "_bucket"])
        .withColumn(out_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_offset", "_rn")
    )


def smallest_n(df: DataFrame, key: str, n: int, tie: str, total: int | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (ties by ``tie``), for a key uniform in [0, 1).

    Rather than sending the top n of every partition to one task, a threshold
    with a safety margin first keeps about n candidates; only those are ordered.
    The threshold grows until enough candidates exist, so the result is exact.
    """
    if n <= 0:
        return df.limit(0)
    if total is None:
        total = df.count()
    if n >= total:
        return df
    q = min(1.0, (n + 6.0 * (n ** 0.5) + 64.0) / max(total, 1))
    while True:
        cand = df.where(F.col(key) < F.lit(q))
        if q >= 1.0 or cand.count() >= n:
            return cand.orderBy(F.col(key), F.col(tie)).limit(n)
        q = min(1.0, q * 2.0)
