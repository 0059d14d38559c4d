import os
from collections import Counter

import numpy as np
import pytest
from shelfsort.operators.features import class_index_of
from shelfsort.plans import titles


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_svm_beats_majority_and_report_adds_up(spark, sf01):
    rows = titles.train_title_svm(spark, sf01).collect()
    acc = sum(r["category_seq"] == r["predicted_seq"] for r in rows) / len(rows)
    majority = Counter(r["category_seq"] for r in rows).most_common(1)[0][1] / len(rows)
    assert acc > majority
    report = titles.title_accuracy_by_category(spark, sf01).collect()
    n_sample = spark.read.parquet(f"{sf01}/products.parquet").count()
    assert sum(r["n_test"] for r in report) == min(n_sample, 100_000) // 10 == len(rows)
    weighted = sum(r["n_test"] * r["accuracy"] for r in report) / len(rows)
    assert weighted == pytest.approx(acc)


def test_margins_match_predictions(spark, sf01):
    preds = {r["product_seq"]: r["predicted_seq"] for r in titles.train_title_svm(spark, sf01).collect()}
    for r in titles.score_titles_svm(spark, sf01).collect():
        assert r["classes"] == sorted(r["classes"])
        best = max(range(len(r["margins"])), key=lambda i: (r["margins"][i], -i))
        assert r["classes"][best] == preds[r["product_seq"]]


def test_model_round_trip_scores_the_same(spark, sf01):
    for _ in range(2):
        rows = titles.model_roundtrip(spark, sf01).collect()
        assert rows and all(r["same"] for r in rows)


def test_terms_are_never_broadcast(spark):
    from shelfsort.operators.features import ngram_counts

    titles = spark.createDataFrame([(1, "red shoe box"), (2, "shoe box")], "product_seq long, tokens string")
    known = spark.createDataFrame([("shoe", 1.0)], "term string, idf double")
    joined = ngram_counts(titles).join(known, "term")
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 2
