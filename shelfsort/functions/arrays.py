"""Column functions over score and vector arrays (higher-order SQL functions, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_by_class(classes: Column, scores: Column) -> Column:
    """Struct (classes, scores) with classes sorted as numbers and each score kept with its class."""
    pairs = F.array_sort(F.arrays_zip(classes.cast("array<int>").alias("c"), scores.alias("s")))
    return F.struct(
        F.transform(pairs, lambda p: p["c"]).alias("classes"),
        F.transform(pairs, lambda p: p["s"]).alias("scores"),
    )


def argmax(scores: Column) -> Column:
    """0-based position of the largest value; the first position wins a tie."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(logits: Column, digits: int | None = 3) -> Column:
    """exp(x) / sum(exp(x)), computed after subtracting the maximum so large logits stay finite.

    With ``digits`` set, each value is rounded half away from zero.
    """
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    probs = F.transform(exps, lambda e: e / total)
    if digits is None:
        return probs
    return F.transform(probs, lambda p: F.round(p, digits))


def log_sum_exp(logits: Column) -> Column:
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m)))


def blend(text: Column, image: Column, text_weight: float = 0.25, image_weight: float = 0.75) -> Column:
    """Per-class weighted sum of two score arrays of equal length."""
    return F.zip_with(text, image, lambda a, b: F.lit(text_weight) * a + F.lit(image_weight) * b)


def zeros(k: Column | int) -> Column:
    k_col = F.lit(k) if isinstance(k, int) else k
    return F.array_repeat(F.lit(0.0).cast("double"), k_col)


def one_hot(index: Column, k: int | Column) -> Column:
    k_col = F.lit(k) if isinstance(k, int) else k
    return F.transform(F.sequence(F.lit(0), k_col - 1), lambda i: F.when(i == index, 1).otherwise(0))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"), lambda s, x: s + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x.cast("double")))


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - cos(a, b); null when either vector is all zero."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(None).cast("double")).otherwise(F.lit(1.0) - dot(a, b) / (na * nb))


def euclidean_distance(a: Column, b: Column) -> Column:
    diff = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(diff, F.lit(0.0).cast("double"), lambda s, x: s + x))


_METRICS = {"cos": cosine_distance, "cosine": cosine_distance, "euc": euclidean_distance, "euclidean": euclidean_distance}


def distance(metric: str):
    """Pick a distance by name: cos/cosine or euc/euclidean, any letter case."""
    fn = _METRICS.get(str(metric).lower())
    if fn is None:
        raise ValueError(f"unknown distance metric {metric!r}; use cos, cosine, euc or euclidean")
    return fn


def is_zero_vector(a: Column) -> Column:
    return F.forall(a, lambda x: x == 0)
