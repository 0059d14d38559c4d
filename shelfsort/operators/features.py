"""Title features: class list, n-gram counts, TF-IDF, vocabulary and id sequences.

All work is DataFrame work: explode, group and join.  Only the class list (one
row per category) is ever brought to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions.text import ngram_terms, strip_punctuation, tag_tokens, title_words
from shelfsort.operators.ranking import global_positions

MIN_SEQUENCE_LENGTH = 5  # the widest convolution of the title network


def class_list(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct product categories in ascending numeric order, numbered from 0, with their names."""
    ids = products.select("category_seq").where(F.col("category_seq").isNotNull()).distinct()
    names = categories.groupBy("category_seq").agg(F.min("category_name").alias("category_name"))
    # One row per category: an unpartitioned window over it is cheap.
    return (
        ids.join(names, "category_seq", "left")
        .withColumn("class_index", (F.row_number().over(Window.orderBy("category_seq")) - 1).cast("int"))
        .select("class_index", "category_seq", "category_name")
    )


def collect_classes(classes: DataFrame, limit: int = 100_000) -> list[int]:
    """The class ids in index order, for use as model metadata (bounded by ``limit``)."""
    rows = classes.orderBy("class_index").select("category_seq").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"class list longer than {limit}")
    return [int(r[0]) for r in rows]


def class_index_of(category_seq: Column, classes: list[int], fail_unknown: bool = True) -> Column:
    """Position of a category in the class list; an unknown category fails the job (or gives null)."""
    arr = F.array(*[F.lit(c) for c in classes]) if classes else F.array().cast("array<int>")
    pos = (F.array_position(arr, category_seq) - 1).cast("int")
    if not fail_unknown:
        return F.when(pos >= 0, pos)
    return F.when(pos >= 0, pos).otherwise(
        F.raise_error(F.concat(F.lit("category not in class list: "), category_seq.cast("string"))).cast("int")
    )


def title_tokens(product_name: Column) -> Column:
    """Token string of a title as both title models see it: punctuation blanked, then tagged."""
    return tag_tokens(strip_punctuation(product_name))


def ngram_counts(rows: DataFrame, max_n: int = 4, keep: Sequence[str] = ("product_seq",)) -> DataFrame:
    """(*keep, term, n): occurrences of each word 1- to 4-gram in each row's ``tokens``, counted inside the row."""
    words = rows.select(*keep, title_words(F.col("tokens")).alias("_words"))
    terms = words.select(*keep, ngram_terms(F.col("_words"), max_n).alias("_terms"))

    def counted(term: Column) -> Column:
        n = F.size(F.filter("_terms", lambda other: other == term)).cast("bigint")
        return F.struct(term.alias("term"), n.alias("n"))

    # There are many more terms than titles, which estimates do not see: the terms are never the side to broadcast.
    return terms.select(*keep, F.inline(F.transform(F.array_distinct("_terms"), counted))).hint("merge")


def tfidf(prepared: DataFrame, max_n: int = 4) -> DataFrame:
    """Smoothed TF-IDF of title terms, fitted on train rows and applied to all rows, unit length per title.

    weight = n * (ln((1 + N) / (1 + df)) + 1), divided by the row's Euclidean norm.
    """
    is_train = F.col("split") == "train"
    n_train = prepared.where(is_train).count()
    counts = ngram_counts(prepared, max_n, ["product_seq", "split"])
    doc_freq = counts.where(is_train).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = counts.join(doc_freq, "term").select(
        "product_seq", "term",
        (F.col("n") * (F.log(F.lit(1.0 + n_train) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))).alias("_w"),
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("product_seq")))
    return weighted.select("product_seq", "term", (F.col("_w") / norm).alias("weight"))


def max_sequence_length(prepared: DataFrame) -> DataFrame:
    """Largest number of single-space-separated fields of the token strings (empty string counts 1)."""
    return prepared.agg(F.max(F.size(F.split(F.col("tokens"), " ", -1))).cast("int").alias("max_length"))


def _seq_buckets(df: DataFrame, col: str, n_buckets: int) -> Column:
    bounds = df.approxQuantile(col, [i / n_buckets for i in range(1, n_buckets)], 0.001)
    uniq = sorted(set(float(b) for b in bounds if b is not None and not math.isnan(b)))
    arr = F.array(*[F.lit(b) for b in uniq]) if uniq else F.array().cast("array<double>")
    return F.size(F.filter(arr, lambda b: b <= F.col(col).cast("double")))


def vocabulary(prepared: DataFrame, n_buckets: int = 32) -> DataFrame:
    """Distinct train tokens numbered from 1 in order of first appearance (rows by product_seq, tokens left to right)."""
    train = prepared.where(F.col("split") == "train").select("product_seq", "tokens")
    tokens = train.select("product_seq", F.posexplode(F.split("tokens", " ", -1)).alias("pos", "token")).where(
        F.col("token") != ""
    )
    first = tokens.groupBy("token").agg(F.min(F.struct("product_seq", "pos")).alias("_first")).select(
        "token", F.col("_first.product_seq").alias("product_seq"), F.col("_first.pos").alias("pos")
    )
    positioned = global_positions(first, ["product_seq", "pos"], _seq_buckets(first, "product_seq", n_buckets))
    return positioned.select("token", (F.col("position") + 1).cast("int").alias("token_id"))


def encode_sequences(prepared: DataFrame, vocab: DataFrame, length: int) -> DataFrame:
    """Vocabulary ids of each token string, 0 for unknown tokens, cut or right-padded with 0 to ``length``."""
    tokens = prepared.select(
        "product_seq", F.posexplode_outer(F.split("tokens", " ", -1)).alias("pos", "token")
    ).where(F.col("token").isNull() | (F.col("token") != ""))
    ided = tokens.join(vocab, "token", "left").select(
        "product_seq", "pos", F.when(F.col("token").isNull(), None).otherwise(F.coalesce("token_id", F.lit(0))).alias("token_id")
    )
    seqs = ided.groupBy("product_seq").agg(
        F.array_sort(F.collect_list(F.when(F.col("token_id").isNotNull(), F.struct("pos", "token_id")))).alias("_s")
    )
    ids = F.transform("_s", lambda s: s["token_id"].cast("int"))
    padded = F.slice(F.concat(ids, F.array_repeat(F.lit(0), F.lit(length))), 1, length)
    return prepared.select("product_seq", "split").join(seqs.select("product_seq", padded.alias("ids")), "product_seq", "left") \
        .select("product_seq", "split", F.coalesce("ids", F.array_repeat(F.lit(0), F.lit(length))).alias("ids"))
