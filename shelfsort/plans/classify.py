"""Title-plus-image classification: 0.25 x title probabilities + 0.75 x image probabilities.

Both the batch job and the request stream go through :func:`classify_rows`, so
they give the same answer for the same rows.  The image of a catalog product is
its stored one, found by the product key that its URL carries; that of a request
or a partner product is what its address answers.  A missing or unreadable image
contributes zeros, and the title decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions.arrays import argmax, blend, softmax, zeros
from shelfsort.models import image_head as H
from shelfsort.models import svm
from shelfsort.models import text_cnn as C
from shelfsort.operators.features import title_tokens
from shelfsort.plans import catalog, image_model, text_cnn, titles
from shelfsort.plans.downloads import from_answers
from shelfsort.plans.images import decode_frame, embed_frame
from shelfsort.session import fitted_path, is_complete
from shelfsort.sources.batches import BatchStore
from shelfsort.sources.tables import read_table

TEXT_WEIGHT = 0.25
IMAGE_WEIGHT = 0.75


def url_key(url: F.Column) -> F.Column:
    """Product key named by a catalog image URL, or null."""
    digits = F.regexp_extract(url, r"/images/((?:[0-9]/)+)img\.jpg$", 1)
    return F.replace(digits, F.lit("/"), F.lit("")).try_cast("bigint")


def path_key(path: F.Column) -> F.Column:
    """Product key of a stored image path such as img/train/7/123.jpg or img/train/7/123_nohash_1.jpg."""
    key = F.regexp_extract(path, r"/([0-9]+)(?:_nohash_[^/]*)?\.[^./]+$", 1)
    return F.when(key != "", key).try_cast("bigint")


def image_probabilities(spark: SparkSession, data_dir: str, classes: list[int]) -> DataFrame:
    """(image_key, image_probs): head probabilities of each product's readable stored image, in class-list order."""
    model, labels = image_model.fit_or_load(spark, data_dir)
    vectors = image_model.model_vectors(spark, data_dir)
    images = read_table(spark, data_dir, "images").join(vectors.select(F.col("name").alias("path")), "path", "left_semi")
    readable = decode_frame(images, allow_non_rgb=True).where(F.col("status") != "failed").select(F.col("path").alias("name"))
    keyed = vectors.join(readable, "name", "left_semi").withColumn("image_key", path_key(F.col("name"))).where(
        F.col("image_key").isNotNull()
    )
    # One image per product: the first name in sort order.
    first = keyed.groupBy("image_key").agg(F.min("name").alias("name"))
    chosen = keyed.join(first, ["image_key", "name"])
    return _in_class_order(H.probabilities(model, chosen, ["image_key"]), labels, classes)


def address_probabilities(spark: SparkSession, data_dir: str, classes: list[int], named: DataFrame | None = None) -> DataFrame:
    """(image_key, image_probs) by image address: head probabilities of every readable image that an address gave.

    Images are embedded where they are read; only their vectors and scores go on.  With ``named``, rows with an
    ``image_key``, only the addresses in it are scored.
    """
    model, labels, _ = image_model.encoded_head(spark, data_dir)
    answers = read_table(spark, data_dir, "image_host").where(F.col("status") == 200)
    if named is not None:
        answers = answers.join(named.select(F.col("image_key").alias("url")), "url", "left_semi")
    vectors = embed_frame(answers.select(F.col("url").alias("path"), "content")).withColumnRenamed("name", "image_key")
    return _in_class_order(H.probabilities(model, vectors, ["image_key"]), labels, classes)


def _in_class_order(scored: DataFrame, labels: list[int], classes: list[int]) -> DataFrame:
    """Probabilities by label turned into ``image_probs`` by class; a class without labelled images gets 0."""
    label_arr = H.label_array(labels)
    aligned = F.transform(
        F.array(*[F.lit(int(c)) for c in classes]),
        lambda c: F.coalesce(F.get(F.col("probs"), (F.array_position(label_arr, c) - 1).cast("int")), F.lit(0.0)),
    )
    return scored.select("image_key", aligned.alias("image_probs"))


def choose(text: DataFrame, images: DataFrame, categories: DataFrame, classes: list[int], key: str) -> DataFrame:
    """(key, category_seq, category_name, used_image) from title ``probs`` and the image scores of ``image_key``."""
    joined = text.join(images, "image_key", "left")
    image = F.coalesce(F.col("image_probs"), zeros(len(classes)))
    best = argmax(blend(F.col("probs"), image, TEXT_WEIGHT, IMAGE_WEIGHT))
    picked = joined.select(
        key, F.get(H.label_array(classes), best).alias("category_seq"), F.col("image_probs").isNotNull().alias("used_image")
    )
    names = categories.groupBy("category_seq").agg(F.min("category_name").alias("category_name"))
    return picked.join(names, "category_seq", "left").select(
        key, "category_seq", "category_name", "used_image"
    )


class TitleImageClassifier:
    """Both models, loaded once: the title network's weights broadcast, the scores of all images stored.

    ``image_scores`` says what an ``image_key`` is: a product key (:func:`image_probabilities`) or an image address
    (:func:`address_probabilities`).
    """

    def __init__(self, spark: SparkSession, data_dir: str, image_scores=image_probabilities):
        self.spark = spark
        self.data_dir = data_dir
        self.image_scores = image_scores
        self.model = text_cnn.fit_or_load(spark, data_dir)
        params, _, self.classes, _ = self.model
        self.bc = spark.sparkContext.broadcast(C.to_bytes(params))
        self.categories = read_table(spark, data_dir, "categories")

    def images_of(self, rows: DataFrame) -> DataFrame:
        """(image_key, image_probs) for the images that ``rows`` name, and maybe others."""
        tables = ("images", "image_vectors", "image_host")
        path = fitted_path(self.spark, self.image_scores.__name__, self.data_dir, tables, self.classes)
        if not is_complete(self.spark, path):
            self.image_scores(self.spark, self.data_dir, self.classes).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def classify(self, rows: DataFrame, key: str) -> DataFrame:
        """(key, category_seq, category_name, used_image) for rows with ``product_name`` and ``image_key``."""
        text = text_cnn.title_probabilities(self.spark, self.data_dir, rows.select(key, "product_name"), key, self.model, self.bc)
        return choose(text.join(rows.select(key, "image_key"), key), self.images_of(rows), self.categories, self.classes, key)


class AddressClassifier(TitleImageClassifier):
    """Fetches, embeds and scores the image at an address when a row first names it, and keeps the scores.

    ``fetch`` adds ``content`` and ``status`` to rows with a ``url``; by default it takes the answers in ``image_host``
    as they are at that time. An address without a readable image is asked again when it is named again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fetch: Callable[[DataFrame], DataFrame] | None = None, store: str | None = None):
        super().__init__(spark, data_dir)
        self.head, self.labels, _ = image_model.encoded_head(spark, data_dir)
        self.fetch = fetch or (lambda plan: from_answers(plan, read_table(spark, data_dir, "image_host")))
        root = store or fitted_path(spark, "address_scores", data_dir, ("images", "image_host"), self.classes)
        self.scores = BatchStore(spark, root, "image_key", "image_key string, image_probs array<double>")

    def images_of(self, rows: DataFrame) -> DataFrame:
        named = rows.select(F.col("image_key").alias("url")).where("url is not null").distinct()
        new = named.join(self.scores.keys().withColumnRenamed("image_key", "url"), "url", "left_anti")
        answers = self.fetch(new).where(F.col("status") == "ok").select(F.col("url").alias("path"), "content")
        vectors = embed_frame(answers).withColumnRenamed("name", "image_key")
        self.scores.append(_in_class_order(H.probabilities(self.head, vectors, ["image_key"]), self.labels, self.classes))
        return self.scores.table()


def classify_rows(spark: SparkSession, data_dir: str, rows: DataFrame, key: str) -> DataFrame:
    return TitleImageClassifier(spark, data_dir).classify(rows, key)


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every held-out product from its title and its catalog image together."""
    test = titles.prepare_title_training_set(spark, data_dir).where(F.col("split") == "test").select("product_seq")
    products = read_table(spark, data_dir, "products").join(test, "product_seq", "left_semi")
    rows = products.select("product_seq", "product_name", url_key(F.col("img")).alias("image_key"))
    return classify_rows(spark, data_dir, rows, "product_seq")


def classify_feed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalog category for every new partner product, from its title and the image at its address."""
    model, classes = titles.fit_or_load_svm(spark, data_dir)
    feed = catalog.feed_products(spark, data_dir).select(
        F.lit(0).alias("part"), "product_cd", F.col("image_url").alias("image_key"),
        title_tokens(F.coalesce("goods_name", F.lit(""))).alias("tokens"),
    )
    scored = svm.margins(model, feed, len(classes), key="product_cd").select("product_cd", softmax(F.col("margins"), None).alias("probs"))
    text = scored.join(feed.select("product_cd", "image_key"), "product_cd")
    images = address_probabilities(spark, data_dir, classes, feed)
    return choose(text, images, read_table(spark, data_dir, "categories"), classes, "product_cd")
