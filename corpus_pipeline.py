"""From raw documents to a training mix, in five steps.

Each step takes (spark, docs, data_dir) and returns the documents that go on, with the columns they came with;
the last one adds ``copy``, as a document may be in the mix more than once. ``data_dir`` holds the tables
``documents``, ``labels`` and ``benchmark``. Every step's result is saved before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.llm.decontamination import decontaminate
from shelfsort.llm.line_dedup import drop_repeated_lines
from shelfsort.llm.minhash_dedup import drop_near_duplicates
from shelfsort.llm.mixing import mixed_documents
from shelfsort.llm.quality import good_documents
from shelfsort.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document has, up to two edits."""
    return drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that has 80 % of its five-word runs in common."""
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents and passages that are not in the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of all sources, repeated or left out until each source has its share."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from ``documents`` below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
