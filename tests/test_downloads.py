import tempfile

from pyspark.sql import functions as F

from shelfsort.plans import downloads, images


def test_stored_answers_decide_the_outcome(spark):
    # Made-up addresses and answers.
    plan = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)], "item long, url string")
    answers = spark.createDataFrame(
        [("a", 200, bytearray(b"xyz")), ("b", 404, bytearray(b"gone")), ("c", 200, bytearray())],
        "url string, status int, content binary",
    )
    got = {r["item"]: (r["status"], r["error"], r["content"]) for r in downloads.from_answers(plan, answers).collect()}
    assert got == {
        1: ("ok", None, bytearray(b"xyz")), 2: ("failed", "status 404", None), 3: ("failed", "empty answer", None),
        4: ("failed", "no answer", None), 5: ("failed", "no answer", None),
    }


def test_network_fetch_goes_on_after_a_failure(spark):
    with tempfile.NamedTemporaryFile(suffix=".ppm") as file:
        file.write(b"image")
        file.flush()
        plan = spark.createDataFrame([("p1", f"file://{file.name}"), ("p2", "file:///no/such/file"), ("p3", None)], "item string, url string")
        got = {r["item"]: (r["status"], r["content"]) for r in downloads.from_network(plan).collect()}
    assert got == {"p1": ("ok", bytearray(b"image")), "p2": ("failed", None), "p3": ("failed", None)}


def test_product_images_of_a_sample_or_all(spark, sf001):
    products = spark.read.parquet(f"{sf001}/products.parquet").count()
    nothing = [F.lit(None).cast("binary").alias("content"), F.lit("failed").alias("status"), F.lit("no answer").alias("error")]
    for n, rows in ((5, 5), (None, products)):
        assert images.image_download_plan(spark, sf001, n=n).count() == rows
        assert downloads.fetch_product_images(spark, sf001, n=n, fetch=lambda plan: plan.select("*", *nothing)).count() == rows


def test_answers_nobody_asked_for_are_dropped_before_the_join(spark):
    # Made-up addresses and answers: some repeated, some null, one asked for without an answer.
    plan = spark.createDataFrame([(1, "u1"), (2, "u1"), (3, "u2"), (4, "unanswered"), (5, None)], "item long, url string")
    rows = [(f"u{i}", 200, bytearray(b"xyz")) for i in range(1000)] + [("u1", 200, bytearray(b"again")), (None, 200, bytearray(b"lost"))]
    rows += [("u2", None, None)]
    answers = spark.createDataFrame(rows, "url string, status int, content binary")
    left = downloads.drop_unasked(answers, plan)
    assert left.columns == answers.columns
    assert left.count() < 20
    every, few = downloads.from_answers(plan, answers), downloads.from_answers(plan, left)
    assert every.count() == 8
    assert every.exceptAll(few).count() == few.exceptAll(every).count() == 0
    assert downloads.drop_unasked(answers, plan.limit(0)).count() == 0


def test_marks_of_many_addresses_stay_few(spark, monkeypatch):
    monkeypatch.setattr(downloads, "MARK_ROWS", 4)
    plan = spark.range(1000).select(F.concat(F.lit("u"), "id").alias("url"))
    answers = spark.range(3000).select(F.concat(F.lit("u"), "id").alias("url"), F.lit(200).alias("status"), F.lit(b"x").alias("content"))
    # With all marks set, nothing can be dropped, and nothing asked for is lost.
    assert downloads.drop_unasked(answers, plan).join(plan, "url", "left_semi").count() == 1000


def test_shop_images_get_the_answers_to_their_addresses(spark, sf001):
    got = downloads.fetch_shop_images(spark, sf001)
    expected = downloads.from_answers(downloads.shop_images(spark, sf001), spark.read.parquet(f"{sf001}/image_host.parquet"))
    expected = expected.withColumn("length", F.octet_length("content").cast("bigint")).select(got.columns)
    assert got.where(F.col("status") == "ok").count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
