import os

import numpy as np
import pytest
from pyspark.sql import functions as F


def test_distance_examples(spark):
    from shelfsort.functions.arrays import distance

    df = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    cos = [r[0] for r in df.select(distance("COS")(F.col("a"), F.col("b"))).collect()]
    euc = [r[0] for r in df.select(distance("Euclidean")(F.col("a"), F.col("b"))).collect()]
    assert cos[0] == pytest.approx(1.0) and cos[1] is None
    assert euc[0] == pytest.approx(1.414214, abs=1e-6)
    with pytest.raises(ValueError):
        distance("manhattan")
