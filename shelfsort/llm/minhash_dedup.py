"""Near-duplicate documents: universal hash minima in bands find candidates, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.components import connected_components
from shelfsort.llm.shingles import mix, shingle_set
from shelfsort.llm.tables import broadcast_if_small, by_group, gathered, meet_in_blocks, stored, whole_groups

BANDS = 32
#: A pair at the threshold may share no band with this probability at most.
MISSED = 1e-4
#: Minima by which candidates are compared before their full sets are.
SKETCH = 64
#: Characters of text that one comparing task holds from each side.
BLOCK_CHARS = 4_000_000


def rows_per_band(percent: int) -> int:
    """The most minima per band that still find pairs of ``percent`` similarity."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** BANDS <= MISSED:
        rows += 1
    return rows


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Smallest value of every universal hash ``factor * x + shift`` (modulo 2**32) over the shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):  # pieces that stay in the processor's cache
        hashed = factors[:, None] * low[None, i : i + 1024]
        hashed += shifts[:, None]
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, a digest of the set and band values of every document's shingles."""
    rows = rows_per_band(percent)
    draw = np.random.default_rng(31)
    factors = (draw.integers(0, 2**31, BANDS * rows) * 2 + 1).astype(np.uint32)
    shifts = draw.integers(0, 2**32, BANDS * rows).astype(np.uint32)
    weights = draw.integers(1, 2**63, (BANDS, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salt = draw.integers(1, 2**63, BANDS, dtype=np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                if not len(found):
                    out.append((doc_id, 0, None, None))
                    continue
                low = minima(found, factors, shifts)
                bands = mix((low.reshape(BANDS, rows) * weights).sum(axis=1, dtype=np.uint64) + salt)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                out.append((doc_id, len(found), digest, bands.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInPandas(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def links_in(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, block: np.ndarray, cross: bool,
             percent: int) -> np.ndarray:
    """Smallest id each document reaches inside one group, over links confirmed on the full sets.

    With ``cross``, only pairs from different blocks are compared. A pair already connected is skipped,
    so a group of many copies costs little more than one comparison each.
    """
    n = len(ids)
    root = np.arange(n)
    size = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(size)
    parts = [code[e - s : e] for e, s in zip(ends, size)]
    alike = np.zeros((n, n), np.uint8)
    for k in range(sketches.shape[1]):
        alike += sketches[:, k, None] == sketches[None, :, k]
    # Six standard deviations of the estimate below the threshold: no pair at the threshold is lost here.
    share = percent / 100
    least = sketches.shape[1] * (share - 6 * (share * (1 - share) / sketches.shape[1]) ** 0.5)
    open_ = np.ones(n, bool)
    seen = np.zeros(int(code.max()) + 1, bool)
    for i in np.argsort(-alike.sum(axis=1, dtype=np.int64), kind="stable"):  # the most typical copy first
        open_[i] = False
        fits = open_ & (root != root[i]) & (alike[i] >= least)
        fits &= 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
        if cross:
            fits &= block != block[i]
        others = np.flatnonzero(fits)
        if not len(others):
            continue
        seen[parts[i]] = True
        starts = np.concatenate(([0], np.cumsum(size[others])[:-1]))
        common = np.add.reduceat(seen[np.concatenate([parts[j] for j in others])].astype(np.int64), starts)
        seen[parts[i]] = False
        linked = others[100 * common >= percent * (size[i] + size[others] - common)]
        if len(linked):
            joined = np.isin(root, np.append(root[linked], root[i]))
            root[joined] = root[joined].min()
    least_id = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least_id, root, ids)
    return least_id[root]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union or more.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per row of ``docs`` that has an id: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (the document is that
    smallest one). Fewer than ``width`` words make one shingle; null and empty texts have none and link with
    nothing. Rows that share an id count as one document. Rows without an id are left out.

    Documents with equal sets are one node of the graph. Nodes that share a band with others form candidate
    groups; only their texts are read again, large groups in blocks, and every link is confirmed on full sets.
    """
    signed = stored(signatures(docs, width, percent))
    filled = signed.where("n_shingles > 0")
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("node")))
    rows = filled.join(classes, "digest")
    banded = rows.where("doc_id = node").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = banded.join(shared, "band").where("node != first").select("node", "first")
    groups = stored(connected_components(candidates).withColumnRenamed("component", "candidates"))

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(broadcast_if_small(groups, 32), "node")
    # A document counts some characters more than it has, so that blocks of short texts stay small too.
    weighed = texts.withColumn("chars", F.coalesce(F.length("text"), F.lit(0)) + 2000)
    blocks = meet_in_blocks(weighed, "candidates", "node", "chars", BLOCK_CHARS).drop("chars")

    def confirm(group: dict[str, np.ndarray]) -> pd.DataFrame:
        draw = np.random.default_rng(32)
        factors = (draw.integers(0, 2**31, SKETCH) * 2 + 1).astype(np.uint32)
        shifts = draw.integers(0, 2**32, SKETCH).astype(np.uint32)
        sets = [shingle_set(text, width) for text in group["text"]]
        full = np.array([len(s) > 0 for s in sets])
        sets = [s for s in sets if len(s)]
        ids = group["node"][full]
        if len(sets) < 2:
            return pd.DataFrame({"a": ids, "b": ids})[:0]
        sketches = np.stack([minima(s, factors, shifts) for s in sets])
        cross = group["block_a"][0] != group["block_b"][0]
        root = links_in(ids, sets, sketches, group["block"][full], cross, percent)
        return pd.DataFrame({"a": ids, "b": root})[ids != root]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from gathered(map(confirm, whole_groups(batches, ["candidates", "block_a", "block_b"])))

    links = by_group(blocks, "candidates", "block_a", "block_b").mapInPandas(compare, "a long, b long")
    copies = rows.where("doc_id != node").select("doc_id", "node")
    found = connected_components(links.union(copies))
    component = F.coalesce("component", "doc_id")
    return signed.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, with all its columns.

    Of rows that share an id, one stays. Rows without an id all stay.
    """
    found = near_duplicates(docs, width, percent).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("n"))
    ids = stored(found.where("not kept or n > 1").select(F.col("doc_id").alias("_id"), F.col("kept").alias("_kept")))
    marked = docs.join(broadcast_if_small(ids, 16), F.col("doc_id") == F.col("_id"), "left")
    once = marked.where("_id is null").drop("_id", "_kept")
    repeated = marked.where("_kept").drop("_id", "_kept").dropDuplicates(["doc_id"])
    return once.union(repeated)
