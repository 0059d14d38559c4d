"""What each document filter removes, alone and after the others.

A filter's removals depend on which filters ran before it. Documents are counted by the set of filters they fail,
which gives the removals of every coalition of filters. The counts of any order are differences of coalitions, and
a filter's fair share (its Shapley value) is the exact solution of a least-squares problem over all coalitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.tables import broadcast_if_small, stored

COUNTS = ["documents", "good", "toxic"]
REPORT = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text's words and letters, by name: true where the text fails."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    return {
        "A": F.size(words) < 100,  # short
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),  # repetitive
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),  # shouting
        "D": text.rlike("[#$%&*|]"),  # symbols
    }


def coalition_sums(counts: np.ndarray) -> np.ndarray:
    """Documents that each set of filters removes, from the documents (rows) that fail exactly each set."""
    sets = np.arange(len(counts))
    return (sets[:, None] & sets[None, :] != 0).astype(np.int64) @ counts


def fair_shares(removed: list[int]) -> list[Fraction]:
    """Shapley value of every filter, from the removals of all coalitions (by bit set).

    The values are the additive model that fits all coalitions best under the Shapley kernel's weights while
    summing to what all filters remove together. The normal equations, with a multiplier for that condition,
    are solved in fractions, so nothing is rounded.
    """
    n = len(removed).bit_length() - 1
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            rows[i][-1] += weight * removed[coalition]
            for j in members:
                rows[i][j] += weight
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[-1])
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows[:n]]


def order_report(counts: np.ndarray, names: list[str]) -> list[tuple]:
    """Every step of every order of the filters, from counts (documents, good, toxic) by set of failed filters."""
    gone = coalition_sums(counts)
    everyone, total = len(gone) - 1, int(counts[:, 0].sum())
    shares = [int(factorial(len(names)) * x) for x in fair_shares(gone[:, 0].tolist())]
    report = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = (gone[after] - gone[before]).tolist()
            failed, alone = int(gone[1 << i, 0]), int(gone[everyone, 0] - gone[everyone ^ 1 << i, 0])
            report.append(("".join(names[k] for k in order), step, names[i], total - int(gone[after, 0]), removed, failed - removed,
                           alone, good, toxic, shares[i]))
            before = after
    return report


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], repeats: str, part: str = "lang") -> DataFrame:
    """Report of all orders in which filters may run, for each value of the column ``part``.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``failures`` names filters and says where a document fails;
    the filter named ``repeats`` fails documents whose text a smaller ``doc_id`` has too, in any part. Null texts
    are empty, null parts an empty string, and documents without an id come last. Of rows that share an id and a
    text, all but one repeat it. ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of several labels the
    highest counts, and documents without a label are neither good nor toxic.

    Each order has one row per step: ``kept`` documents after it, ``removed`` by it, ``redundant`` (failing its
    filter, removed before), ``unique_fails`` (failing its filter alone), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``: its filter's removals summed over all orders. An empty table has no parts.
    """
    names = [*failures, repeats]
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    known = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    # Texts are read once; what is saved of each document takes some 50 bytes.
    filled = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marked = stored(filled.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed")))
    rows = marked.join(broadcast_if_small(stored(known), 24), "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )
    first = rows.groupBy("digest").agg(
        F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "part", "failed", "good", "toxic")).alias("row")
    ).select("row.part", "row.failed", "row.good", "row.toxic")

    def counted(some: DataFrame, sign: int, repeated: bool) -> DataFrame:
        mask = F.col("failed") + (1 << len(failures) if repeated else 0)
        sums = [(sign * F.sum(c)).alias(name) for c, name in zip((F.lit(1), "good", "toxic"), COUNTS)]
        return some.groupBy("part", mask.alias("failed")).agg(*sums)

    # All documents count as repeats, but for the first one of each text.
    first = stored(counted(first, 1, False))
    back = first.select("part", (F.col("failed") + (1 << len(failures))).alias("failed"), *[(-F.col(c)).alias(c) for c in COUNTS])
    counts = counted(rows, 1, True).union(first).union(back).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])

    def report(part: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(names), len(COUNTS)), np.int64)
        table[part["failed"]] = part[COUNTS]
        out = pd.DataFrame(order_report(table, names), columns=REPORT.replace(",", "").split()[2::2])
        out.insert(0, "part", part["part"].iloc[0])
        return out

    return counts.groupBy("part").applyInPandas(report, REPORT)
