"""Saved results follow their inputs, and broken runs leave no trace in stores."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from shelfsort.plans import classify, images, titles
from shelfsort.sources.batches import BatchStore


def _copied(data_dir, *tables):
    """A folder of its own with copies of some tables, each as a folder of files."""
    folder = tempfile.mkdtemp(prefix="copied-")
    for table in tables:
        source = f"{data_dir}/{table}.parquet"
        if os.path.isdir(source):
            shutil.copytree(source, f"{folder}/{table}.parquet")
        else:
            os.mkdir(f"{folder}/{table}.parquet")
            shutil.copy(source, f"{folder}/{table}.parquet/part-0.parquet")
    return folder


def test_new_products_lead_to_a_new_split_and_model(spark, sf001):
    data = _copied(sf001, "products", "categories")
    split, model = titles.prepare_title_training_set(spark, data), titles.svm_model_path(spark, data)
    before = {r["product_seq"] for r in split.collect()}
    assert titles.svm_model_path(spark, data) == model  # unchanged files, same model
    more = spark.read.parquet(f"{sf001}/products.parquet").withColumn("product_seq", F.col("product_seq") + 10**9)
    more.write.mode("append").parquet(f"{data}/products.parquet")
    after = {r["product_seq"] for r in titles.prepare_title_training_set(spark, data).collect()}
    assert after == before | {i + 10**9 for i in before}
    assert titles.svm_model_path(spark, data) != model


def test_store_takes_complete_batches_only(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = BatchStore(spark, root, "name", "name string, n int")
    assert store.table().count() == store.keys().count() == 0
    store.append(spark.createDataFrame([("a", 1), ("b", 1)], store.schema))
    store.append(spark.createDataFrame([("b", 2), ("c", 2)], store.schema))  # as a run at the same time would
    spark.createDataFrame([("d", 3)], store.schema).write.parquet(f"{root}/batch-0")
    os.remove(f"{root}/batch-0/_SUCCESS")  # as a run that broke would leave it
    rows = {r["name"]: r["n"] for r in store.table().collect()}
    assert store.table().count() == 3 and rows["a"] == 1 and rows["b"] in (1, 2) and rows["c"] == 2


def test_embedding_goes_on_after_a_broken_first_run(spark, sf001):
    root = tempfile.mkdtemp(prefix="emb-")
    os.mkdir(f"{root}/batch-broken")
    names = [r["name"] for r in images.embed_images(spark, sf001, store=root).select("name").collect()]
    assert names and len(names) == len(set(names))
    assert images.pending_embeddings(spark, sf001, store=root).count() == 0
    unreadable = spark.createDataFrame([("x.jpg", bytearray(b"")), ("y.jpg", bytearray(b"no image"))], "path string, content binary")
    assert images.embed_frame(unreadable).count() == images.embed_frame(unreadable.limit(0)).count() == 0


def test_addresses_answered_after_the_start_are_used(spark, sf001):
    data = _copied(sf001, "products", "categories", "images", "image_vectors")
    answers = spark.read.parquet(f"{sf001}/image_host.parquet").where("status = 200 and octet_length(content) > 100")
    early, late = (r["url"] for r in answers.orderBy("url").limit(2).collect())
    answers.where(F.col("url") == early).write.parquet(f"{data}/image_host.parquet")
    classifier = classify.AddressClassifier(spark, data, store=tempfile.mkdtemp(prefix="scores-"))
    rows = spark.createDataFrame([(1, "title", early), (2, "title", late), (3, "title", None)], "request_id long, product_name string, image_key string")

    def used():
        return {r["request_id"] for r in classifier.classify(rows, "request_id").where("used_image").collect()}

    assert used() == {1}
    answers.where(F.col("url") == late).write.mode("append").parquet(f"{data}/image_host.parquet")
    assert used() == {1, 2}
    assert classifier.scores.keys().count() == 2
