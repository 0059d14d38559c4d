"""Folds of the labelled documents and the bounded samples that classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.tables import share_of_rows


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text, modulo ``folds``. A null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents outside the fold held out, null texts left out.

    Ids are drawn first, by a hash, so that texts are read for them alone; their number is bounded, which
    makes the broadcast safe. Repeated labels of one document count once, the highest.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    drawn = share_of_rows(known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")), rows, "doc_id")
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "label")
