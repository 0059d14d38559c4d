"""Near-duplicate embeddings: spherical-cap filters bring close vectors together, exact cosines confirm them.

A filter is a direction; it takes every vector whose inner product with it passes a bound. Directions are
structured as a random product code: a rotated space is cut in two halves, each half has its own random code
words, and every pair of code words is a direction. A vector then finds all filters it passes from two short
lists of inner products instead of one product per filter. Several rotations make the filters independent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.components import connected_components
from shelfsort.llm.tables import by_group, gathered, meet_in_blocks, stored, whole_groups

#: Filters of each rotation that a random vector passes on average.
PASSED = 2
#: A pair at the least cosine may share no filter with about this probability; closer pairs share one more often.
MISSED = 0.001
#: Vectors that a filter takes on average. Larger tables get more filters, so that work grows with their rows.
TAKEN = 400
#: Vectors that one comparing task holds from each side.
BLOCK = 1024
#: Filter numbers lie below this.
FILTERS = 2**32


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class ProductCode:
    """The filters for vectors of one length: ``words`` code words for each half of every rotated space.

    There are as many rotations as pairs at ``cosine`` need to share a filter nearly always, as tried on random pairs.
    """

    def __init__(self, length: int, words: int, cosine: float):
        self.n_words, self.half = words, length // 2 if length >= 8 else 0  # halves of short vectors say too little
        draw = np.random.default_rng([41, length, words])
        parts = [self.half, length - self.half] if self.half else [length]
        self.turns, self.words = [], []

        def add_rotation() -> None:
            self.turns.append(np.linalg.qr(draw.normal(size=(length, length)))[0])
            self.words.append([_unit(draw.normal(size=(words, n))) for n in parts])

        for _ in range(4):
            add_rotation()
        trial = _unit(draw.normal(size=(max(4, 2_000_000 // words ** len(parts)), length)))[:2000]
        self.bound = np.mean([np.quantile(self._sums(trial, r), 1 - PASSED / words ** len(parts)) for r in range(4)]) - 1e-9
        a = _unit(draw.normal(size=(500, length)))
        away = draw.normal(size=a.shape)
        away -= (away * a).sum(axis=1, keepdims=True) * a
        b = _unit(cosine * a + (1 - cosine**2) ** 0.5 * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9))
        pairs = [set(zip(*(x.tolist() for x in self.passed(side)))) for side in (a, b)]
        met = len({(row, number // words**2) for row, number in pairs[0] & pairs[1]}) / (4 * len(a))
        for _ in range(4, math.ceil(math.log(MISSED) / math.log(1 - min(max(met, 0.001), 0.999)))):
            add_rotation()

    def _lists(self, vectors: np.ndarray, r: int) -> list[np.ndarray]:
        turned = vectors @ self.turns[r]
        cut = [turned[:, : self.half], turned[:, self.half :]] if self.half else [turned]
        return [part @ words.T for part, words in zip(cut, self.words[r])]

    def _sums(self, vectors: np.ndarray, r: int) -> np.ndarray:
        lists = self._lists(vectors, r)
        return lists[0] if len(lists) == 1 else lists[0][:, :, None] + lists[1][:, None, :]

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and filter numbers of all filters that the unit vectors pass."""
        rows, filters, n = [], [], self.n_words
        for r in range(len(self.turns)):
            lists = self._lists(vectors, r)
            # A code word of the first half is open only if the best one of the second half lifts it over the bound.
            best = lists[1].max(axis=1, keepdims=True) if len(lists) == 2 else 0
            row, first = np.nonzero(lists[0] + best >= self.bound)
            number = r * n * n + first
            if len(lists) == 2:
                pick, second = np.nonzero(lists[0][row, first][:, None] + lists[1][row] >= self.bound)
                row, number = row[pick], r * n * n + first[pick] * n + second
            rows.append(row)
            filters.append(number)
        return np.concatenate(rows), np.concatenate(filters)


@lru_cache(maxsize=8)
def product_code(length: int, words: int, cosine: float) -> ProductCode:
    """The filters for one vector length, made once in each worker process."""
    return ProductCode(length, words, cosine)


def least_reached(close: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that every vector reaches over the links in ``close``, a symmetric matrix."""
    least = ids.copy()
    unseen = np.ones(len(ids), bool)
    for i in np.argsort(ids):
        if not unseen[i]:
            continue
        unseen[i] = False
        front = np.array([i])
        while len(front):
            least[front] = ids[i]
            front = np.flatnonzero(close[front].any(axis=0) & unseen)
            unseen[front] = False
    return least


def compare_group(group: dict[str, np.ndarray], cosine: float) -> pd.DataFrame | None:
    """Number of links of each vector in one filter, and the smallest id it reaches over them.

    A pair is linked only in the first filter that both vectors pass.
    """
    vectors = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(len(group["unit"]), -1)
    close = vectors @ vectors.T >= cosine
    np.fill_diagonal(close, False)
    if group["block_a"][0] != group["block_b"][0]:
        close &= group["block"][:, None] != group["block"][None, :]
    some = np.flatnonzero(close.any(axis=0))
    if not len(some):
        return None
    close = close[np.ix_(some, some)]
    here = group["place"][0] % FILTERS
    lists = [np.frombuffer(x, np.int32) for x in group["filters"][some]]
    earlier = [x[x < here] for x in lists]
    if sum(map(len, earlier)):
        names, code = np.unique(np.concatenate(earlier), return_inverse=True)
        has = np.zeros((len(some), len(names)), np.float32)
        has[np.repeat(np.arange(len(some)), [len(x) for x in earlier]), code] = 1
        close &= has @ has.T == 0
    linked = np.flatnonzero(close.any(axis=0))
    close = close[np.ix_(linked, linked)]
    ids, copies = group["node"][some][linked], group["copies"][some][linked]
    return pd.DataFrame({"node": ids, "links": close @ copies, "other": least_reached(close, ids)})


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and ``kept`` (it is that smallest one).
    Vectors that are null, empty, zero or hold null or non-finite values link with nothing, nor do vectors of
    different length. Equal vectors are compared once and counted as often as they occur. Rows without an id
    are left out; repeats of a row count as one vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    # Two hashes of the values stand for a vector: 128 bits.
    key = F.when(usable, F.struct(F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g")))
    keyed = rows.withColumn("same", key)
    classes = stored(
        keyed.where("same is not null").groupBy("same")
        .agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies"))
    )
    nodes = keyed.join(classes, "same").where("vec_id = node").dropDuplicates(["same"]).select("node", "copies", "embedding")

    words = max(16, math.ceil((PASSED * classes.count() / TAKEN) ** 0.5))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["embedding"].map(len)
            for length, part in batch.groupby(lengths):
                code = product_code(length, words, cosine)
                for i in range(0, len(part), 2000):
                    piece = part.iloc[i : i + 2000]
                    unit = np.stack(piece["embedding"].to_numpy()).astype(np.float64)
                    unit /= np.abs(unit).max(axis=1, keepdims=True)  # else tiny values lose their squares
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    row, passed = code.passed(unit)
                    order = np.argsort(row, kind="stable")
                    row, passed = row[order], passed[order].astype(np.int32)
                    ends = np.searchsorted(row, np.arange(len(piece) + 1))
                    lists = [passed[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                    packed = [u.tobytes() for u in unit]
                    yield pd.DataFrame({
                        "place": passed + np.int64(length) * FILTERS,
                        "node": piece["node"].to_numpy()[row],
                        "copies": piece["copies"].to_numpy()[row],
                        "unit": [packed[j] for j in row],
                        "filters": [lists[j] for j in row],
                    })

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = whole_groups(batches, ["place", "block_a", "block_b"])
        results = (compare_group(group, cosine) for group in groups)
        yield from gathered(x for x in results if x is not None and len(x))

    found = nodes.mapInPandas(find, "place long, node long, copies long, unit binary, filters binary")
    blocks = meet_in_blocks(found.withColumn("one", F.lit(1)), "place", "node", "one", BLOCK)
    links = stored(
        by_group(blocks, "place", "block_a", "block_b").mapInPandas(compare, "node long, links long, other long")
        .groupBy("node", "other").agg(F.sum("links").alias("links"))
    )
    members = keyed.join(classes, "same", "left").select("vec_id", "node", "copies")
    same = members.where("vec_id != node").select("vec_id", "node")
    found = connected_components(links.select("node", "other").union(same)).withColumnRenamed("node", "member")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "vec_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return members.join(counts, "node", "left").join(found, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
