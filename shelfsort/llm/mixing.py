"""Mix documents of several sources to target shares, repeating or leaving out documents by systematic sampling.

Everything here is DataFrame expressions. The words a source should give divided by the words it has is
the number of copies expected of each of its documents. Expected copies are summed along the documents of
the source, one random offset is added, and a document is emitted once for every whole number its part of
that line crosses. Documents are laid out by size, so that the words taken stay within about the largest
document's size of the target, whatever the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.llm.tables import stored

#: Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names; the list starts again after the last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most a source may be repeated.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
#: Parts that the documents of one source and size are numbered in, so that none holds a hot source.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """Words each source should give, from one row (source, source_size) per source.

    Sources share ``total_share`` of all words by weight. One that would be repeated more than
    ``most_repeats`` times stops there, and what is left over goes to the others by weight. In order of
    the weight at which they would stop, the sources that stop come first, so running sums find the rest.
    """
    line = Window.orderBy("source_size_per_weight", "place")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    placed = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("source_size_per_weight", F.col("most") / F.col("weight"))
    )
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = placed.withColumn("level", left / weight_left).withColumn(
        "stops", F.col("source_size_per_weight") <= F.col("level")
    )
    shared = F.min(F.when(~F.col("stops"), F.struct("source_size_per_weight", "place", "level"))).over(everything)["level"]
    target = F.when(F.col("stops"), F.col("most")).otherwise(F.least("most", F.col("weight") * shared))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = 7,
    columns: tuple = ("*",),
) -> DataFrame:
    """Number of copies the mix takes of every document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns ``row`` (a struct of the ``columns`` named, all
    by default, so no name can clash), ``size``, ``source_size``, ``target`` and ``copies``. A null source is a source of
    its own. A text that is null or has no words has size 0 and follows its source like any other; a
    source without any words has target 0 and gives no copies. Repeated rows count each. The same
    documents and seed give the same mix in any partitioning; rows equal in every column may swap places.
    """
    # A struct holding the source is never null itself, so a null source joins like any other.
    sized = docs.select(
        F.struct(*columns).alias("row"), F.struct(F.col("source")).alias("origin"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), F.col("doc_id").alias("doc_id"),
    ).withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int"))
    sized = stored(sized)  # words are counted once
    cells = sized.groupBy("origin", "size", "part").agg(F.count("*").alias("docs"))
    by_size = cells.groupBy("origin", "size").agg(F.sum("docs").alias("docs"))
    totals = by_size.groupBy("origin").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(totals.select("origin.source", "source_size"), weights, total_share, most_repeats).select(
        F.struct(F.col("source")).alias("origin"), "source_size", "target"
    )

    def before(order: str, *of: str) -> Column:
        line = Window.partitionBy(*of).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("docs").over(line), F.lit(0))

    smaller = by_size.withColumn("smaller", before("size", "origin")).drop("docs").join(targets, "origin")
    starts = (
        cells.withColumn("earlier", before("part", "origin", "size"))
        .join(smaller, ["origin", "size"])
        .select("origin", "size", "part", "source_size", "target", (F.col("earlier") + F.col("smaller")).alias("start"))
    )
    order = Window.partitionBy("origin", "size", "part").orderBy("draw", "doc_id")
    placed = sized.withColumn("number", F.row_number().over(order)).join(starts, ["origin", "size", "part"])
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The offset of a source: one uniform draw from its name and the seed.
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), "origin"), F.lit(2**31)) / F.lit(float(2**31))
    end = F.col("start") + F.col("number")
    crossed = F.floor(end * each + offset) - F.floor((end - 1) * each + offset)
    return placed.select(
        "row", "size", "source_size", "target", F.least(crossed, F.lit(most_repeats)).cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it, with ``copy`` from 1.

    A column of ``docs`` that is named ``copy`` is replaced.
    """
    taken = mix_sources(docs, **settings).where("copies > 0")
    out = taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).select("row.*", "_copy")
    return out.drop("copy").withColumnRenamed("_copy", "copy")
