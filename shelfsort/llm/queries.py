"""The corpus jobs as queries: each applies one operator to a whole table below ``data_dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm import (
    decontamination, embedding_dedup, fill_in_middle, filter_audit, html_text, language_id, line_dedup, minhash_dedup, mixing, quality,
    toxicity, url_filter, warc,
)
from shelfsort.llm.labelled import held_out
from shelfsort.llm.tables import stored
from shelfsort.session import checkpoint_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding: a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.9)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in 13-word passages of benchmark items, and in which items."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    names = F.sha2(F.concat_ws(",", "items"), 256)
    return decontamination.find_items(docs, items, window=13, columns=("doc_id",)).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        names.alias("items_sha256"), decontamination.contaminated(percent=5).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the documents with a known one."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.language(F.col("text"), *language_id.fit_languages(docs, folds=5, fold=0))
    return docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    score = quality.quality_score(F.col("text"), quality.fit_quality(docs, labels, folds=4, fold=2))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled documents."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    found = toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(docs, labels, folds=5, fold=0))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), found["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that no earlier line of any document repeats, up to two edits."""
    docs = _table(spark, data_dir, "documents")
    lines = F.size(F.filter(F.split("text", "\n"), lambda line: line != ""))
    counted = line_dedup.document_version(docs.select("doc_id", "text", F.coalesce(lines, F.lit(0)).cast("long").alias("n_lines"))).drop("text")
    numbers = F.coalesce("kept", F.array().cast("array<int>"))
    return counted.join(line_dedup.kept_lines(docs), ["doc", "version"], "left").select(
        "doc_id", "n_lines", F.size(numbers).cast("long").alias("n_kept"), numbers.alias("kept_lines")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page after a way through WARC archives: written, read back, its payload measured."""
    folder = f"{checkpoint_root(spark)}/shelfsort/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, data_dir, "pages"), folder, least_revisit=0)
    read = warc.read_archives(spark, folder)
    size, digest = F.length("payload").cast("long"), warc.payload_digest(F.col("payload"))
    found = stored(read.select("page_id", "record_type", "refers_to", size.alias("payload_bytes"), digest.alias("payload_digest")))
    first = found.where("record_type = 'response'").dropDuplicates(["page_id"]).select(
        F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest")
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    again = found.where("record_type = 'revisit'").join(first, "refers_to").select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
    return found.where("record_type != 'revisit'").select(columns).union(again)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, 85 % of the union in common."""
    return minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix of all sources takes from every document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), columns=("doc_id",))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


#: Host, path, and whether the addresses there may be used.
ADDRESS_RULES = [("net", "/", False), ("example.net", "/en/", True), ("example.com", "/de/", False), ("org", "/fr/", True)]


def judged_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every web page may be used, by rules for its address and its aliases."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, allow boolean")
    judged = url_filter.judge_addresses(_table(spark, data_dir, "pages"), rules, columns=("page_id",))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order they may run in."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, labels, filter_audit.text_failures(F.col("text")), repeats="E")


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text that comes back from it, as digests."""
    docs = _table(spark, data_dir, "documents")
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", fill_in_middle.text_digest("frames").alias("output_sha256"),
        F.sha2(fill_in_middle.original_text("frames", "form"), 256).alias("restored_sha256"),
    )
