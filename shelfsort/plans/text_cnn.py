"""Train and apply the convolutional title network on Spark.

Training is data-parallel in rounds (federated averaging, McMahan et al. 2017):
each round broadcasts the current weights; every shard of the training rows
runs one local epoch of mini-batch Adam in its own task (``mapInPandas``) and
emits its new weights cut into fixed-size blocks; blocks are averaged, weighted
by the shard's row count, with a ``groupBy(block)`` and ``Summarizer.mean``.
Only the averaged weights (model parameters) reach the driver, once per round.

A run folder holds the configuration, the vocabulary, the class list, a
checkpoint every 1,000 steps and the final weights; a later call with the same
data and settings loads the run instead of training again.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.arrays import argmax, softmax
from shelfsort.models import text_cnn as C
from shelfsort.operators import features as FE
from shelfsort.plans import titles
from shelfsort.session import fitted_path, is_complete
from shelfsort.sources.tables import read_table

log = logging.getLogger(__name__)

BLOCK = 1 << 16


def _encoded(prepared: DataFrame, vocab: DataFrame, length: int, classes: list[int]) -> DataFrame:
    enc = FE.encode_sequences(prepared, vocab, length)
    labels = prepared.select("product_seq", FE.class_index_of(F.col("category_seq"), classes).alias("label"))
    return enc.join(labels, "product_seq")


def _local_epoch(params_bc, cfg: C.Config, round_no: int, batch_size: int, lr: float, seed: int):
    n_widths = len(cfg.widths)

    def run(batches):
        from pyspark import TaskContext

        frames = [pdf for pdf in batches if len(pdf)]
        part = TaskContext.get().partitionId()
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        ids = np.stack([np.asarray(x, dtype=np.int64) for x in pdf["ids"]])
        labels = pdf["label"].to_numpy(dtype=np.int64)
        rng = np.random.default_rng([seed, round_no, part])
        whole = C.from_bytes(params_bc.value, n_widths)
        # Only embeddings of tokens in the shard can change in it; padding stays id 0.
        used, ids = np.unique(np.append(np.minimum(ids, cfg.vocab_size - 1), 0), return_inverse=True)
        ids = ids[:-1].reshape(len(labels), -1)
        local = replace(cfg, vocab_size=len(used))
        params = replace(whole, embedding=whole.embedding[used])
        opt = C.Adam(params, lr=lr)
        order = rng.permutation(len(labels))
        losses, steps = [], 0
        for start in range(0, len(order), batch_size):
            idx = order[start:start + batch_size]
            loss, grads = C.loss_and_grads(params, local, ids[idx], labels[idx], rng)
            params = opt.step(params, grads, n_widths)
            losses.append(loss * len(idx))
            steps += 1
        whole.embedding[used] = params.embedding
        flat = C.flatten(replace(params, embedding=whole.embedding))
        n = float(len(labels))
        blocks = [(b, n, flat[b * BLOCK:(b + 1) * BLOCK], 0.0, 0) for b in range((len(flat) + BLOCK - 1) // BLOCK)]
        blocks.append((-1, n, [], float(sum(losses)), steps))
        yield pd.DataFrame(blocks, columns=["block", "n", "values", "loss_sum", "steps"])

    return run


def _save_params(spark: SparkSession, params: C.Params, path: str) -> None:
    spark.createDataFrame([(bytearray(C.to_bytes(params)),)], "weights binary").coalesce(1).write.mode("overwrite").parquet(path)


def _load_params(spark: SparkSession, path: str, n_widths: int) -> C.Params:
    return C.from_bytes(bytes(spark.read.parquet(path).first()["weights"]), n_widths)


def fit_or_load(
    spark: SparkSession,
    data_dir: str,
    embed_dim: int = 128,
    n_filters: int = 128,
    widths: tuple[int, ...] = (3, 4, 5),
    batch_size: int = 256,
    max_epochs: int = 100,
    lr: float = 0.005,
    patience: int = 2,
    min_improvement: float = 0.05,
    n_shards: int | None = None,
    min_batches: int = 8,
    seed: int = 42,
    refit: bool = False,
):
    """The trained network: (params, config, class list, run folder)."""
    run = fitted_path(spark, "text_cnn", data_dir, ("products", "categories"), embed_dim, n_filters, widths, batch_size, max_epochs, lr, patience,
                    min_improvement, n_shards, min_batches, seed)
    n_widths = len(widths)
    if not refit and is_complete(spark, f"{run}/final"):
        meta = json.loads(spark.read.text(f"{run}/config").first()[0])
        cfg = C.Config(**{**meta["config"], "widths": tuple(meta["config"]["widths"])})
        return _load_params(spark, f"{run}/final", n_widths), cfg, meta["classes"], run

    prepared = titles.prepare_title_training_set(spark, data_dir)
    vocab = FE.vocabulary(prepared)
    vocab.write.mode("overwrite").parquet(f"{run}/vocabulary")
    vocab = spark.read.parquet(f"{run}/vocabulary")
    classes = FE.collect_classes(spark.read.parquet(f"{titles.training_set_path(spark, data_dir, titles.S.DEFAULT_SAMPLE_SIZE, titles.SEED)}/class_list"))
    spark.createDataFrame(list(enumerate(classes)), "class_index int, category_seq int").coalesce(1).write.mode(
        "overwrite").parquet(f"{run}/class_list")
    max_len = FE.max_sequence_length(prepared).first()["max_length"] or 0
    length = max(int(max_len), max(widths), FE.MIN_SEQUENCE_LENGTH)
    vocab_size = int(vocab.agg(F.max("token_id")).first()[0] or 0) + 1
    cfg = C.Config(vocab_size=vocab_size, seq_len=length, n_classes=len(classes), embed_dim=embed_dim,
                   widths=tuple(widths), n_filters=n_filters)
    spark.createDataFrame([(json.dumps({"config": asdict(cfg), "classes": classes}),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{run}/config")

    # Shards are written once, so every round reads the same rows per task (and lineage is cut).
    # Each shard gets at least ``min_batches`` local steps per round, so small data is not diluted.
    encoded = _encoded(prepared, vocab, length, classes)
    n_train = prepared.where(F.col("split") == "train").count()
    shards = n_shards or max(1, min(spark.sparkContext.defaultParallelism, n_train // (batch_size * min_batches)))
    encoded.where(F.col("split") == "train").select("product_seq", "ids", "label").repartition(shards, "product_seq") \
        .write.mode("overwrite").parquet(f"{run}/train_shards")
    train = spark.read.parquet(f"{run}/train_shards").repartition(shards, "product_seq").persist(StorageLevel.MEMORY_AND_DISK)
    encoded.where(F.col("split") == "test").select("product_seq", "ids", "label").write.mode("overwrite").parquet(f"{run}/test_rows")
    test = spark.read.parquet(f"{run}/test_rows")

    params = C.init_params(cfg, seed)
    best, stale, global_step, next_ckpt = float("inf"), 0, 0, 1000
    history = []
    try:
        for round_no in range(max_epochs):
            bc = spark.sparkContext.broadcast(C.to_bytes(params))
            out = train.mapInPandas(
                _local_epoch(bc, cfg, round_no, batch_size, lr, seed),
                "block int, n double, values array<float>, loss_sum double, steps int",
            ).persist(StorageLevel.MEMORY_AND_DISK)
            stats = out.where(F.col("block") == -1).agg(F.sum("loss_sum"), F.sum("n"), F.max("steps")).first()
            averaged = (
                out.where(F.col("block") >= 0)
                .groupBy("block")
                .agg(Summarizer.mean(array_to_vector(F.col("values")), F.col("n")).alias("mean"))
                .select("block", vector_to_array("mean", "float32").alias("values"))
                .orderBy("block")
                .collect()
            )
            out.unpersist()
            bc.destroy()
            params = C.unflatten(np.concatenate([np.asarray(r["values"], dtype=np.float32) for r in averaged]), params, len(widths))
            loss = float(stats[0]) / float(stats[1])
            global_step += int(stats[2] or 0)
            history.append((round_no, global_step, loss))
            log.info("round %d step %d training loss %.4f", round_no, global_step, loss)
            while global_step >= next_ckpt:
                _save_params(spark, params, f"{run}/checkpoints/step={next_ckpt}")
                acc = _accuracy(spark, params, cfg, test)
                log.info("step %d test accuracy %.4f", next_ckpt, acc)
                next_ckpt += 1000
            if loss < best * (1 - min_improvement):
                best, stale = loss, 0
            else:
                stale += 1
                if stale >= patience:
                    break
    finally:
        train.unpersist()
    spark.createDataFrame(history, "round int, step long, loss double").coalesce(1).write.mode("overwrite").parquet(f"{run}/history")
    _save_params(spark, params, f"{run}/final")
    return params, cfg, classes, run


def logits_frame(rows: DataFrame, params: C.Params, cfg: C.Config, key: str = "product_seq", bc=None) -> DataFrame:
    """(key, logits) for rows with ``ids``; the weights are broadcast once and reused by every batch of a task."""
    spark = rows.sparkSession
    if bc is None:
        bc = spark.sparkContext.broadcast(C.to_bytes(params))
    n_widths = len(cfg.widths)

    def run(batches):
        p = C.from_bytes(bc.value, n_widths)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            ids = np.stack([np.asarray(x, dtype=np.int64) for x in pdf["ids"]])
            out = []
            for start in range(0, len(ids), 512):
                logits, _ = C.forward(p, cfg, ids[start:start + 512], None)
                out.extend(logits.astype(np.float64).tolist())
            yield pd.DataFrame({key: pdf[key], "logits": out})

    key_type = dict(rows.dtypes)[key]
    return rows.select(key, "ids").mapInPandas(run, f"{key} {key_type}, logits array<double>")


def _accuracy(spark: SparkSession, params: C.Params, cfg: C.Config, rows: DataFrame) -> float:
    scored = logits_frame(rows, params, cfg).join(rows.select("product_seq", "label"), "product_seq")
    return float(scored.agg(F.avg((argmax(F.col("logits")) == F.col("label")).cast("double"))).first()[0] or 0.0)


def encode_titles(spark: SparkSession, run: str, cfg: C.Config, rows: DataFrame, key: str) -> DataFrame:
    """Ids of raw titles (``product_name``), through the same steps as training."""
    vocab = spark.read.parquet(f"{run}/vocabulary")
    tokens = rows.select(F.col(key).alias("product_seq"), FE.title_tokens(F.coalesce(F.col("product_name"), F.lit(""))).alias("tokens"),
                         F.lit("any").alias("split"))
    return FE.encode_sequences(tokens, vocab, cfg.seq_len).select(F.col("product_seq").alias(key), "ids")


def score_titles(spark: SparkSession, data_dir: str, rows: DataFrame, key: str = "product_seq", model=None, bc=None) -> DataFrame:
    """(key, classes, logits, predicted_seq) for rows with ``product_name``."""
    params, cfg, classes, run = model or fit_or_load(spark, data_dir)
    logits = logits_frame(encode_titles(spark, run, cfg, rows, key), params, cfg, key, bc)
    cls = F.array(*[F.lit(int(c)) for c in classes])
    return logits.select(key, cls.alias("classes"), "logits", F.get(cls, argmax(F.col("logits"))).alias("predicted_seq"))


def _test_products(spark: SparkSession, data_dir: str) -> DataFrame:
    test = titles.prepare_title_training_set(spark, data_dir).where(F.col("split") == "test").select("product_seq", "category_seq")
    names = read_table(spark, data_dir, "products").select("product_seq", "product_name", "img")
    return test.join(names, "product_seq")


def score_titles_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits per class (ascending class order) and the top class of every held-out title, dropout off."""
    return score_titles(spark, data_dir, _test_products(spark, data_dir))


def train_text_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out products with their label and the network's predicted category."""
    scored = score_titles_cnn(spark, data_dir)
    labels = _test_products(spark, data_dir).select("product_seq", "category_seq")
    return scored.join(labels, "product_seq").select("product_seq", "category_seq", "predicted_seq")


def title_probabilities(spark: SparkSession, data_dir: str, rows: DataFrame, key: str = "product_seq", model=None, bc=None) -> DataFrame:
    """(key, classes, probs): softmax of the network's logits, rounded to 3 places."""
    scored = score_titles(spark, data_dir, rows, key, model, bc)
    return scored.select(key, "classes", softmax(F.col("logits"), 3).alias("probs"))
