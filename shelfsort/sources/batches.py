"""Tables that grow by whole batches.

Every append writes a folder of its own. A batch belongs to the table once Spark has marked its folder as complete,
so a run that breaks leaves nothing half-written, and runs side by side do not disturb each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.session import path_exists


class BatchStore:
    """A table of ``schema`` below ``root`` with one row per ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str):
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema

    def batches(self) -> list[str]:
        """Folders of the complete batches, by name."""
        if not path_exists(self.spark, self.root):
            return []
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch-*/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(f.getPath().getParent().toString() for f in files or [])

    def table(self) -> DataFrame:
        """All rows. Of a key that several runs added at the same time, the row of the first batch by name."""
        found = self.batches()
        if not found:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*found)
        if len(found) == 1:
            return rows
        others = [c for c in rows.columns if c != self.key]
        named = rows.select("*", F.col("_metadata.file_path").alias("_file"))
        first = named.groupBy(self.key).agg(F.min_by(F.struct(*others), "_file").alias("_first"))
        return first.select(*[F.col(c if c == self.key else f"_first.{c}").alias(c) for c in rows.columns])

    def keys(self) -> DataFrame:
        """Keys of all rows, repeats included."""
        found = self.batches()
        rows = self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)
        return rows.select(self.key)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as one batch. Their keys are expected to be new."""
        rows.write.parquet(f"{self.root}/batch-{uuid.uuid4().hex}")
