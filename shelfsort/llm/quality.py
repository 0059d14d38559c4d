"""Document quality: histogram gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.labelled import training_texts

#: Labelled documents the trees are fitted on, at most about.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 60, 4, 64, 0.2, 5.0
#: Score from which a document counts as good.
GOOD = 0.7

STATISTICS = (
    "bytes", "words", "bytes_per_word", "upper_case", "digits", "punctuation", "symbols", "beyond_ascii",
    "distinct_words", "repeated_next_word", "lines", "distinct_lines", "words_per_line", "ends_of_sentence",
)
_KIND = np.zeros((256, 6))
_KIND[65:91, 0] = 1
_KIND[97:123, 1] = 1
_KIND[48:58, 2] = 1
_KIND[[ord(c) for c in ".,;:!?'\"()-"], 3] = 1
_KIND[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"], 4] = 1
_KIND[128:, 5] = 1


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; all 0 for a null or empty text. Shares lie between 0 and 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits, marks, symbols, other = counts @ _KIND
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    n, m, size = max(len(words), 1), max(len(lines), 1), len(data)
    return [
        float(size), float(len(words)), size / n, upper / max(upper + lower, 1), digits / size, marks / size,
        symbols / size, other / size, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, float(len(lines)),
        len(set(lines)) / m, len(words) / m, counts[[33, 46, 63]].sum() / n,
    ]


@dataclass
class Trees:
    """Complete trees of one depth as flat arrays: node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    base: float
    feature: np.ndarray
    bound: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, bound, leaf in zip(self.feature, self.bound, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; splits are searched in histograms of ``BINS`` quantile bins.

    With one label only, or no rows, the score is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    feature = np.zeros((TREES, inner), np.int64)
    bound = np.full((TREES, inner), np.inf)
    leaf = np.zeros((TREES, inner + 1))
    if not 0 < y.sum() < len(y):
        return Trees(base, feature, bound, leaf)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    total = np.full(len(y), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            best = np.zeros(width)
            for f, c in enumerate(cuts):
                place = (node - first) * BINS + binned[:, f]
                g = np.bincount(place, slope, width * BINS).reshape(width, BINS)
                h = np.bincount(place, weight, width * BINS).reshape(width, BINS)
                gl, hl = g.cumsum(axis=1)[:, : len(c)], h.cumsum(axis=1)[:, : len(c)]
                ga, ha = g.sum(axis=1, keepdims=True), h.sum(axis=1, keepdims=True)
                gain = gl**2 / (hl + 1) + (ga - gl) ** 2 / (ha - hl + 1) - ga**2 / (ha + 1)
                gain[(hl < LEAST_WEIGHT) | (ha - hl < LEAST_WEIGHT)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better] = top[better]
                feature[t, first : first + width][better] = f
                bound[t, first : first + width][better] = c[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > bound[t, node])
        node -= inner
        leaf[t] = RATE * np.bincount(node, slope, inner + 1) / (np.bincount(node, weight, inner + 1) + 1)
        total += leaf[t, node]
    return Trees(base, feature, bound, leaf)


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, rows: int = TRAINING_ROWS) -> Trees:
    """Trees for ``labels.quality``, from labelled documents outside the fold held out."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [text_statistics(t) for t in batch["text"]], "label": batch["label"]})

    sample = training_texts(docs, labels, "quality", folds, fold, rows)
    found = sample.mapInPandas(measure, "x array<double>, label int").toPandas()
    x = np.array(found["x"].tolist(), float).reshape(-1, len(STATISTICS))
    y = found["label"].to_numpy(float)
    order = np.lexsort((*x.T, y))  # sums then do not depend on the order rows arrive in
    return fit_trees(x[order], y[order])


def quality_score(text: Column, trees: Trees) -> Column:
    """Score of a text between 0 and 1; null and empty texts have one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array([text_statistics(t) for t in texts], float).reshape(-1, len(STATISTICS))))

    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is ``GOOD`` or more, with all their columns."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= GOOD)
