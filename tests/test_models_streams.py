import os
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfsort.models import text_cnn as network
from shelfsort.plans import classify, text_cnn
from shelfsort.streaming import requests as R


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_text_cnn_learns_and_beats_majority(spark, sf01):
    rows = text_cnn.train_text_cnn(spark, sf01).collect()
    acc = sum(r["category_seq"] == r["predicted_seq"] for r in rows) / len(rows)
    majority = Counter(r["category_seq"] for r in rows).most_common(1)[0][1] / len(rows)
    assert acc > majority
    _, _, _, run = text_cnn.fit_or_load(spark, sf01)
    history = [r["loss"] for r in spark.read.parquet(f"{run}/history").orderBy("round").collect()]
    assert history[-1] < history[0]


def test_network_multiplies_each_token_once_per_batch():
    cfg = network.Config(vocab_size=6, seq_len=7, n_classes=3, embed_dim=4, widths=(2, 3), n_filters=5)
    params = network.init_params(cfg, 1)
    params = network.Params.from_arrays([a.astype(np.float64) for a in params.arrays()], 2)
    ids, labels = np.array([[1, 2, 1, 3, 0, 0, 0], [5, 1, 0, 0, 0, 0, 0]] * 20), np.array([0, 2] * 20)
    _, cache = network.forward(params, cfg, ids)
    assert cache[0].tolist() == [0, 1, 2, 3, 5]
    assert cache[2].shape == (5, 4)
    _, grads = network.loss_and_grads(params, cfg, ids, labels, None)
    for array, grad in zip(params.arrays(), grads.arrays()):
        for at in list(np.ndindex(array.shape))[::7]:
            kept, losses = array[at], []
            for step in (1e-5, -1e-5):
                array[at] = kept + step
                losses.append(network.loss_and_grads(params, cfg, ids, labels, None)[0])
            array[at] = kept
            assert abs((losses[0] - losses[1]) / 2e-5 - grad[at]) < 1e-4


def test_titles_of_any_length_share_a_batch():
    cfg = network.Config(vocab_size=9, seq_len=8, n_classes=2, embed_dim=3, widths=(2, 3), n_filters=4)
    params = network.init_params(cfg, 3)
    ids = np.array([[1, 0, 2, 0, 0, 0, 0, 0], [0] * 8, [3, 4, 5, 6, 7, 8, 1, 2], [5, 0, 0, 0, 0, 0, 0, 0]])
    _, cache = network.forward(params, cfg, ids)
    for w, cw, cb, pooled, first in zip(cfg.widths, params.conv_w, params.conv_b, cache[3], cache[4]):
        windows = np.stack([params.embedding[ids[:, t:t + w]].reshape(len(ids), -1) @ cw for t in range(8 - w + 1)])
        assert np.allclose(pooled, np.maximum(windows.max(axis=0) + cb, 0), atol=1e-5)
        assert np.allclose(np.take_along_axis(windows, first[None], 0)[0], windows.max(axis=0), atol=1e-5)


def test_sure_predictions_leave_no_subnormal_gradients():
    cfg = network.Config(vocab_size=4, seq_len=5, n_classes=2, embed_dim=3, widths=(2,), n_filters=4)
    params = network.init_params(cfg, 1)
    params.dense_b[:] = 70.0, 0.0
    _, grads = network.loss_and_grads(params, cfg, np.array([[1, 2, 3, 0, 0]]), np.array([0]), None)
    assert not any(((a != 0) & (np.abs(a) < 1e-19)).any() for a in grads.arrays())


def test_shard_trains_only_embeddings_of_its_tokens(spark, monkeypatch):
    cfg = network.Config(vocab_size=1000, seq_len=5, n_classes=2, embed_dim=4, widths=(2,), n_filters=3)
    params = network.init_params(cfg, 1)
    sizes = []
    adam = network.Adam

    def watched(start, **settings):
        sizes.append(len(start.embedding))
        return adam(start, **settings)

    monkeypatch.setattr(network, "Adam", watched)
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    weights = type("Weights", (), {"value": network.to_bytes(params)})()
    rows = pd.DataFrame({"ids": [[7, 900, 0, 0, 0], [900, 3, 7, 0, 0]], "label": [0, 1]})
    (out,) = text_cnn._local_epoch(weights, cfg, 0, 2, 0.01, 1)([rows])
    after = network.unflatten(np.concatenate([v for b, v in zip(out["block"], out["values"]) if b >= 0]), params, 1)
    changed = np.flatnonzero((after.embedding != params.embedding).any(axis=1))
    assert sizes == [4] and set(changed) <= {0, 3, 7, 900} and len(changed)


def test_cnn_scores_are_repeatable(spark, sf01):
    a = sorted(map(tuple, text_cnn.score_titles_cnn(spark, sf01).collect()))
    b = sorted(map(tuple, text_cnn.score_titles_cnn(spark, sf01).collect()))
    assert a == b
    assert all(r[1] == sorted(r[1]) for r in a)


def test_classify_products_keeps_text_accuracy(spark, sf01):
    text = {r["product_seq"]: r for r in text_cnn.train_text_cnn(spark, sf01).collect()}
    both = classify.classify_products(spark, sf01).collect()
    assert {r["product_seq"] for r in both} == set(text)
    text_acc = sum(r["category_seq"] == r["predicted_seq"] for r in text.values()) / len(text)
    acc = sum(text[r["product_seq"]]["category_seq"] == r["category_seq"] for r in both) / len(both)
    assert acc > text_acc - 0.01
    assert any(r["used_image"] for r in both)


def _arrivals(spark, data_dir, n_files):
    """Split the requests, in arrival order, into made-up delivery files."""
    rows = spark.read.parquet(f"{data_dir}/requests.parquet").toPandas()
    folder = tempfile.mkdtemp(prefix="arrivals-")
    chunks = [rows.iloc[int(len(rows) * k / n_files):int(len(rows) * (k + 1) / n_files)] for k in range(n_files)]
    return folder, chunks


def _deliver(spark, folder, chunk, k):
    chunk.to_parquet(f"{folder}/part{k:03d}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def test_dedup_stream_survives_restart(spark, sf01):
    folder, chunks = _arrivals(spark, sf01, 4)
    work = tempfile.mkdtemp(prefix="dedup-")
    for k in range(2):
        _deliver(spark, folder, chunks[k], k)
    R.dedup_requests(spark, folder, f"{work}/out", f"{work}/ckpt", file_glob="part*.parquet")
    for k in range(2, 4):
        _deliver(spark, folder, chunks[k], k)
    got = R.dedup_requests(spark, folder, f"{work}/out", f"{work}/ckpt", file_glob="part*.parquet").collect()
    ids = [r["request_id"] for r in got]
    assert len(ids) == len(set(ids))
    want = spark.read.parquet(f"{sf01}/requests.parquet").dropDuplicates(["request_id"])
    assert set(ids) == {r["request_id"] for r in want.collect()}


def test_small_request_files_share_a_batch(spark, sf01):
    folder, chunks = _arrivals(spark, sf01, 6)
    work = tempfile.mkdtemp(prefix="small-files-")
    for k, chunk in enumerate(chunks):
        _deliver(spark, folder, chunk, k)
    got = R.dedup_requests(spark, folder, f"{work}/out", f"{work}/ckpt")
    assert got.count() == spark.read.parquet(f"{sf01}/requests.parquet").select("request_id").distinct().count()
    assert [f for f in os.listdir(f"{work}/ckpt/commits") if f.isdigit()] == ["0"]


def test_classify_stream_equals_batch(spark, sf01):
    stream = {r["request_id"]: tuple(r)[1:] for r in R.classify_request_stream(spark, sf01).collect()}
    batch_rows = spark.read.parquet(f"{sf01}/requests.parquet").dropDuplicates(["request_id"])
    classifier = classify.TitleImageClassifier(spark, sf01, classify.address_probabilities)
    batch = {r["request_id"]: tuple(r)[1:] for r in R.classify_batch(classifier, batch_rows).collect()}
    assert stream == batch
    blank = [k for k, v in stream.items() if v[0] == "rejected"]
    assert blank and all(stream[k][1] is None for k in blank)


def test_late_requests_are_kept(spark, data_root):
    # The odd table's requests come in no order of time; they are made up into eight deliveries here.
    odd = f"{data_root}/odd"
    folder, chunks = _arrivals(spark, odd, 8)
    work = tempfile.mkdtemp(prefix="late-")
    want = {r["request_id"] for r in spark.read.parquet(f"{odd}/requests.parquet").collect()}
    for part in (range(5), range(5, 8)):
        for k in part:
            _deliver(spark, folder, chunks[k], k)
        got = [r["request_id"] for r in R.dedup_requests(spark, folder, f"{work}/out", f"{work}/ckpt").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_requests_table_may_be_a_folder(spark, sf001):
    data = tempfile.mkdtemp(prefix="folder-")
    rows = spark.read.parquet(f"{sf001}/requests.parquet")
    rows.repartition(3).write.parquet(f"{data}/requests.parquet")
    want = {r["request_id"] for r in rows.collect()}
    assert {r["request_id"] for r in R.request_stream_dedup(spark, data).collect()} == want
    assert {r["request_id"] for r in R.request_stream_dedup(spark, sf001).collect()} == want
