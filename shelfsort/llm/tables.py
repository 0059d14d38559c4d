"""Shared steps of the corpus jobs: saved intermediate tables, checked broadcasts, groups cut into blocks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.session import checkpoint_root

#: A table goes to every executor only when rows times row bytes stay below this.
BROADCAST_BYTES = 32 * 2**20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shelfsort/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a saved table for broadcast when its counted size allows it; else leave the join to a shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def share_of_rows(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of ``df``, picked by a hash of ``key``; all rows when there are no more than that."""
    total = df.count()
    if total <= rows:
        return df
    draw = F.pmod(F.xxhash64(F.lit(17), *key), F.lit(2**31)) / F.lit(float(2**31))
    return df.where(draw < rows / total)


def meet_in_blocks(rows: DataFrame, key: str, member: str, weight: str, limit: int) -> DataFrame:
    """Cut groups whose summed ``weight`` passes ``limit`` into blocks, so that no task holds a whole hot group.

    Adds ``block``, ``block_a`` and ``block_b``. Every two members of a group share exactly one
    (key, block_a, block_b); where ``block_a`` differs from ``block_b``, only members of different
    blocks are to be compared. Small groups have one block and are not repeated.
    """
    hot = stored(
        rows.groupBy(key).agg(F.sum(F.col(weight).cast("double")).alias("_sum")).where(F.col("_sum") > limit)
        .select(key, F.ceil(F.col("_sum") / limit).cast("int").alias("_blocks"))
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    return (
        rows.join(broadcast_if_small(hot, 24), key, "left")
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("block", "_other"))
        .withColumn("block_b", F.greatest("block", "_other"))
        .drop("_other", "_blocks")
    )


def by_group(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring each group together and sort it, ready for :func:`whole_groups`."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Yield the columns of each group of a partition sorted by ``keys``, across batch borders.

    Groups of one row are skipped: nothing in them can be compared.
    """
    rest: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = {name: batch[name].to_numpy() for name in batch.columns}
        if rest is not None:
            rows = {name: np.concatenate((rest[name], rows[name])) for name in rows}
        change = np.logical_or.reduce([rows[k][1:] != rows[k][:-1] for k in keys])
        starts = np.flatnonzero(np.concatenate(([True], change)))
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield {name: column[starts[i] : starts[i + 1]] for name, column in rows.items()}
        rest = {name: column[starts[-1] :] for name, column in rows.items()}
    if rest is not None and len(rest[keys[0]]) > 1:
        yield rest


def gathered(frames: Iterable[pd.DataFrame], rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """Join many small results into fewer batches."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if len(held) >= 1000 or len(frame) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)
