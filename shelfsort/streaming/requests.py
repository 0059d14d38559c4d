"""Classification requests as a Structured Streaming job.

Requests are read as a file stream.  Repeated deliveries of a request are
dropped by ``request_id`` alone, however late they or the request itself come:
there is no watermark that could drop a late request.  The ids seen so far are
kept in a RocksDB state store, on disk rather than in memory.  Results are
written per micro-batch into a folder named by the batch id, overwritten on
replay, so a restart from the checkpoint neither loses nor repeats a request.
Models are loaded once when the stream starts, not per request or batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.plans.classify import AddressClassifier, TitleImageClassifier
from shelfsort.session import work_path

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, product_name string, image_url string"
BLANK = r"^(?U)\s*$"
BATCH_BYTES = 64 * 2**20


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(
    spark: SparkSession, source: str, file_glob: str = "*.parquet", max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Deduplicated streaming DataFrame of the request files under ``source``: one file, or a folder of part files.

    A batch takes files up to ``max_bytes_per_trigger``, so that many small files do not make many batches.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)
    raw = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("pathGlobFilter", file_glob)
        .parquet(source)
    )
    return raw.dropDuplicates(["request_id"])


def dedup_requests(
    spark: SparkSession, source: str, sink: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Run the dedup stream over everything available now; return the stored result."""
    query = (
        request_stream(spark, source, file_glob)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(REQUEST_SCHEMA).parquet(sink)


def requests_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the requests table, which is one file or a folder of part files.

    A file stream reads folders only, so a single file is picked from its parent by name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/requests.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return f"{data_dir}/requests.parquet", "*.parquet"
    return data_dir, "requests.parquet"


def request_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request once, with the fields of its first delivery, from a restartable stream."""
    root = work_path(spark, "request_dedup", data_dir)
    source, files = requests_source(spark, data_dir)
    return dedup_requests(spark, source, f"{root}/out", f"{root}/checkpoint", files)


def classify_batch(classifier: TitleImageClassifier, batch: DataFrame) -> DataFrame:
    """(request_id, status, category_seq, category_name, used_image) for one batch of requests."""
    ok = F.col("product_name").isNotNull() & ~F.col("product_name").rlike(BLANK)
    accepted = batch.where(ok).select("request_id", "product_name", F.col("image_url").alias("image_key"))
    classified = classifier.classify(accepted, "request_id").select(
        "request_id", F.lit("ok").alias("status"), "category_seq", "category_name", "used_image"
    )
    rejected = batch.where(~ok | F.col("product_name").isNull()).select(
        "request_id", F.lit("rejected").alias("status"), F.lit(None).cast("int").alias("category_seq"),
        F.lit(None).cast("string").alias("category_name"), F.lit(False).alias("used_image"),
    )
    return classified.unionByName(rejected)


def classify_requests(
    spark: SparkSession, data_dir: str, source: str, out: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Classify every request of the stream under ``source``, one output folder per micro-batch."""
    # Both models are loaded once, before the stream starts; every batch reuses them.
    classifier = AddressClassifier(spark, data_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Several steps read the batch; its files and the ids seen so far are read once.
        batch.persist()
        classify_batch(classifier, batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        batch.unpersist()

    query = (
        request_stream(spark, source, file_glob)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select("request_id", "status", "category_seq", "category_name", "used_image")


def classify_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request classified from its title and image URL, by a restartable stream."""
    root = work_path(spark, "request_classify", data_dir)
    source, files = requests_source(spark, data_dir)
    return classify_requests(spark, data_dir, source, f"{root}/out", f"{root}/checkpoint", files)
