import os

import pytest
from pyspark.sql import functions as F

from shelfsort.plans import scores
from tests.compare import assert_same, duck

CASES = [
    (scores.order_scores, scores.ORDER_SCORES_SQL),
    (scores.top_class, scores.TOP_CLASS_SQL),
    (scores.softmax_scores, scores.SOFTMAX_SCORES_SQL),
    (scores.align_image_scores, scores.ALIGN_IMAGE_SCORES_SQL),
    (scores.fuse_scores, scores.FUSE_SCORES_SQL),
    (scores.fuse_logits, scores.FUSE_LOGITS_SQL),
    (scores.evaluate_blend, scores.EVALUATE_BLEND_SQL),
    (scores.accuracy_by_model, scores.ACCURACY_BY_MODEL_SQL),
    (scores.cross_entropy_by_model, scores.CROSS_ENTROPY_BY_MODEL_SQL),
    (scores.misclassified, scores.MISCLASSIFIED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_softmax_example_and_large_logits(spark):
    from shelfsort.functions.arrays import softmax

    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1000.0, 0.0, 1000.0],)], "x array<double>")
    got = [r[0] for r in df.select(softmax(F.col("x"), 3)).collect()]
    assert got[0] == [0.09, 0.245, 0.665]
    assert got[1] == [0.5, 0.0, 0.5]


def test_blend_examples(spark):
    from shelfsort.functions.arrays import argmax, blend, softmax

    df = spark.createDataFrame([([4.0, 0.0, 0.0], [0.1, 0.8, 0.1])], "t array<double>, i array<double>")
    probs = df.select(blend(softmax(F.col("t"), 3), F.col("i")).alias("b")).select("b", argmax(F.col("b")).alias("k")).first()
    assert [round(v, 6) for v in probs["b"]] == [0.31625, 0.6045, 0.0795] and probs["k"] == 1
    logits = df.select(blend(F.col("t"), F.col("i")).alias("b")).select("b", argmax(F.col("b")).alias("k")).first()
    assert [round(v, 6) for v in logits["b"]] == [1.075, 0.6, 0.075] and logits["k"] == 0


def test_top_class_tie_takes_first(spark):
    from shelfsort.functions.arrays import argmax

    df = spark.createDataFrame([([0.0, 0.0, 0.0],)], "s array<double>")
    assert df.select(argmax(F.col("s"))).first()[0] == 0
