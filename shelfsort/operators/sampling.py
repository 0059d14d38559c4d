"""Seeded sampling and splitting that give the same rows at any partition count.

Randomness comes from md5 of (seed, key), never from ``rand()``, whose stream
depends on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.operators.ranking import global_positions, hash_bucket, smallest_n, unit_hash

DEFAULT_SAMPLE_SIZE = 100_000


def random_sample(products: DataFrame, n: int | None = DEFAULT_SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Uniform sample of min(n, rows) products without replacement; ``None`` takes every row."""
    rows = products.select("product_seq", "product_name", "category_seq")
    if n is None:
        return rows
    keyed = rows.withColumn("_u", unit_hash(F.lit(seed), F.lit("sample"), F.col("product_seq")))
    return smallest_n(keyed, "_u", int(n), "product_seq").drop("_u")


def holdout_split(sample: DataFrame, seed: int = 42, test_share_divisor: int = 10) -> DataFrame:
    """First floor(n / 10) rows of a seeded shuffle are 'test', the rest 'train' (not stratified)."""
    keyed = sample.withColumn("_u", unit_hash(F.lit(seed), F.lit("holdout"), F.col("product_seq")))
    total = keyed.count()
    n_test = total // test_share_divisor
    test_keys = smallest_n(keyed.select("product_seq", "_u"), "_u", n_test, "product_seq", total=total) \
        .select("product_seq", F.lit(True).alias("_test"))
    return (
        keyed.join(test_keys, "product_seq", "left")
        .withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_u", "_test")
    )


def epoch_batches(
    train: DataFrame,
    batch_size: int = 256,
    num_epochs: int = 1,
    seed: int = 42,
    shuffle: bool = True,
    n_buckets: int = 64,
) -> DataFrame:
    """Cut rows into fixed-size batches per epoch; the last batch may be short, none is empty."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    rows = train.select("product_seq", F.explode(F.sequence(F.lit(0), F.lit(num_epochs - 1))).alias("epoch"))
    if shuffle:
        rows = rows.withColumn("_key", unit_hash(F.lit(seed), F.col("epoch"), F.col("product_seq")))
        bucket = hash_bucket(F.col("_key"), n_buckets)
        order = ["_key", "product_seq"]
    else:
        bounds = train.approxQuantile("product_seq", [i / n_buckets for i in range(1, n_buckets)], 0.001)
        bounds_col = F.array(*[F.lit(float(b)) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<double>")
        bucket = F.size(F.filter(bounds_col, lambda b: b <= F.col("product_seq").cast("double")))
        rows = rows.withColumn("_key", F.col("product_seq"))
        order = ["product_seq"]
    positioned = global_positions(rows, order, bucket, partition_cols=["epoch"])
    return positioned.select(
        "epoch", "product_seq", F.floor(F.col("position") / batch_size).cast("int").alias("batch")
    )


def stable_hash_split(labelled: DataFrame, validation_pct: float = 10.0, testing_pct: float = 10.0, key_col: str = "path") -> DataFrame:
    """Assign training / testing / validation from SHA-1 of the name with any '_nohash_...' tail removed.

    Adding rows never moves an existing row, because each row's split depends only on its own key.
    """
    key = F.regexp_replace(F.col(key_col), "_nohash_.*$", "")
    # The low 28 bits of SHA-1 are its last 7 hex digits; masking keeps 27 of them (mod 2^27).
    h = F.conv(F.substring(F.sha1(key), 34, 7), 16, 10).cast("long").bitwiseAND(F.lit((1 << 27) - 1))
    p = h.cast("double") * F.lit(100.0) / F.lit(float((1 << 27) - 1))
    return labelled.withColumn("p", p).withColumn(
        "split",
        F.when(F.col("p") < validation_pct, "validation").when(F.col("p") < validation_pct + testing_pct, "testing").otherwise("training"),
    )


def balanced_sample(rows: DataFrame, how_many: int = 128, seed: int = 42, n_buckets: int = 64) -> DataFrame:
    """Draw ``how_many`` rows with replacement: a uniform label, then a uniform row of that label.

    A negative ``how_many`` returns every row once, numbered in a fixed hash order.
    Rows are numbered within their label across hash buckets, so a label that
    holds a large share of the rows is still spread over many tasks.
    """
    spark = rows.sparkSession
    base = rows.select("path", "label")
    if how_many < 0:
        keyed = base.withColumn("_u", unit_hash(F.lit("row-order"), F.col("path")))
        positioned = global_positions(keyed, ["_u", "path"], hash_bucket(F.col("_u"), n_buckets))
        return positioned.select(F.col("position").alias("draw_no"), "path", "label")
    keyed = base.withColumn("_u", unit_hash(F.lit("row-order"), F.col("path")))
    ranked = global_positions(keyed, ["_u", "path"], hash_bucket(F.col("_u"), n_buckets), partition_cols=["label"], out_col="row_idx")
    sizes = base.groupBy("label").agg(F.count(F.lit(1)).alias("label_size"))
    # One row per label: numbering them with a plain window is cheap.
    labels = sizes.withColumn("label_idx", (F.row_number().over(Window.orderBy("label")) - 1).cast("long"))
    n_labels = labels.agg(F.count(F.lit(1))).first()[0]
    if n_labels == 0:
        return spark.createDataFrame([], "draw_no bigint, path string, label string")
    draws = spark.range(how_many).select(
        F.col("id").alias("draw_no"),
        F.floor(unit_hash(F.lit(seed), F.lit("label"), F.col("id")) * n_labels).cast("long").alias("label_idx"),
        unit_hash(F.lit(seed), F.lit("row"), F.col("id")).alias("_v"),
    )
    picked = draws.join(F.broadcast(labels), "label_idx").withColumn(
        "row_idx", F.floor(F.col("_v") * F.col("label_size")).cast("long")
    )
    return picked.join(ranked.select("label", "row_idx", "path"), ["label", "row_idx"]).select("draw_no", "path", "label")
