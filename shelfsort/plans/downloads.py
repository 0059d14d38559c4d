"""Image downloads: catalog products, partner products, crawled products and lists of addresses.

A fetch takes rows with a ``url`` and adds ``content``, ``status`` (ok or failed) and ``error``; a failing address
gives a row and never stops the job.  :func:`from_answers` takes the answers a crawler stored in ``image_host``
(url, status, content); :func:`from_network` asks the addresses themselves.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from shelfsort.functions.text import DEFAULT_IMAGE_BASE, image_url
from shelfsort.operators.sampling import DEFAULT_SAMPLE_SIZE
from shelfsort.plans.catalog import feed_products
from shelfsort.plans.crawl import crawl_listings
from shelfsort.plans.titles import holdout_split
from shelfsort.session import saved_table, work_path
from shelfsort.sources.catalog_files import URL_LIST_FILE_PATTERN, listed_keys
from shelfsort.sources.tables import read_table

log = logging.getLogger(__name__)

ROWS_AT_ONCE = 64  # images held in memory by a fetching task
MARK_ROWS = 2**18  # most rows of the table of marks, which is broadcast; a row has 64 marks


def url_fetcher(timeout: float = 10.0, retries: int = 1):
    """Default fetcher: ``urllib`` for http, https and file URLs, with one retry after a failure."""
    import urllib.request

    def fetch(url: str) -> bytes:
        last = None
        for _ in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.read()
            except Exception as exc:  # recorded per row; the job goes on
                last = exc
        raise last

    return fetch


def from_network(plan: DataFrame, fetcher_factory=url_fetcher) -> DataFrame:
    """Fetch the ``url`` of every row in parallel tasks, a few images at a time."""

    def run(batches):
        fetch = fetcher_factory()
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[start:start + ROWS_AT_ONCE]
                contents, errors = [], []
                for url in rows["url"]:
                    content, error = None, None
                    try:
                        content = (fetch(url) if url else None) or None
                        error = None if content else "empty answer"
                    except Exception as exc:  # one failing image does not stop the job
                        error = f"{type(exc).__name__}: {exc}"
                    contents.append(content)
                    errors.append(error)
                status = ["failed" if content is None else "ok" for content in contents]
                yield rows.assign(content=contents, status=status, error=errors)

    schema = StructType(list(plan.schema.fields)).add("content", BinaryType()).add("status", StringType()).add("error", StringType())
    return plan.mapInPandas(run, schema)


def from_answers(plan: DataFrame, answers: DataFrame) -> DataFrame:
    """Take the answer to each row's ``url`` from stored answers (url, status, content), one per address."""
    stored = answers.select("url", F.col("status").alias("_code"), F.col("content").alias("_body"))
    error = (
        F.when(F.col("_code").isNull(), "no answer")
        .when(F.col("_code") != 200, F.concat(F.lit("status "), F.col("_code").cast("string")))
        .when(F.coalesce(F.octet_length("_body"), F.lit(0)) == 0, "empty answer")
    )
    return plan.join(stored, "url", "left").select(
        *[F.col(c) for c in plan.columns],
        F.when(error.isNull(), F.col("_body")).alias("content"),
        F.when(error.isNull(), "ok").otherwise("failed").alias("status"),
        error.alias("error"),
    )


def drop_unasked(answers: DataFrame, plan: DataFrame) -> DataFrame:
    """Drop most answers to addresses that ``plan`` doesn't ask for, so that a join needn't move their content.

    Each ``url`` of the plan sets the mark its hashes point to, and answers without a mark go. No answer asked for is lost;
    some others share a mark and stay: about 6 % at a million addresses, 45 % at ten million. The table of marks never
    has more than ``MARK_ROWS`` rows.
    """
    row, bit = F.pmod(F.xxhash64("url"), F.lit(MARK_ROWS)), F.pmod(F.hash("url"), F.lit(64))
    mark = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    marks = plan.groupBy(row.alias("_row")).agg(F.bit_or(mark).alias("_marks"))
    marked = answers.withColumn("_row", row).join(F.broadcast(marks), "_row").where(F.getbit("_marks", bit) == 1)
    return marked.select(*answers.columns)


def _store(fetched: DataFrame, target: str, folders: list[str]) -> DataFrame:
    """Write the fetched rows once, in a folder per value of ``folders``; read back all but the image bytes."""
    # The folders repeat their columns, as folder names do not keep types or empty texts.
    named = fetched.withColumns({f"{c}_folder": F.col(c).cast("string") for c in folders})
    # Rows of a folder come together, in as few files as their size asks for; a large folder is split.
    together = named.withColumn("length", F.octet_length("content").cast("bigint")).hint("rebalance", *[F.col(c) for c in folders])
    together.write.mode("errorifexists").partitionBy(
        *[f"{c}_folder" for c in folders]
    ).parquet(target)
    stored = fetched.sparkSession.read.parquet(target)
    outcomes = stored.select(*[c for c in fetched.columns if c != "content"], "length")
    for r in outcomes.groupBy(folders[0], "status").count().collect():
        log.info("images of %s: %d %s", r[folders[0]], r["count"], r["status"])
    return outcomes


def fetch_product_images(
    spark: SparkSession,
    data_dir: str,
    base: str = DEFAULT_IMAGE_BASE,
    out_dir: str | None = None,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
    seed: int = 42,
    n: int | None = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Fetch one image per split product, store it by split and category, and return every outcome.

    The split is of a sample of ``n`` products; ``None`` takes all.
    """
    split = holdout_split(spark, data_dir, n, seed)
    plan = split.select("product_seq", "split", "category_seq", image_url(F.col("product_seq"), base).alias("url"))
    fetched = fetch(plan) if fetch else from_answers(plan, read_table(spark, data_dir, "image_host"))
    # A fresh folder per run: nothing already stored is replaced.
    target = f"{out_dir or work_path(spark, 'fetched_images', data_dir, base)}/fetch-{uuid.uuid4().hex}"
    return _store(fetched, target, ["split", "category_seq"])


def shop_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, item, category, url) of the images owed for partner products, crawled products and address lists."""
    feed = feed_products(spark, data_dir).where(F.col("image_url").isNotNull()).select(
        F.lit("feed").alias("source"), F.col("product_cd").alias("item"), "category", F.col("image_url").alias("url")
    )
    crawl = crawl_listings(spark, data_dir).select(
        F.lit("crawl").alias("source"), F.col("product_id").alias("item"), F.col("product_cate").alias("category"),
        F.col("product_img").alias("url"),
    )
    listed = listed_keys(read_table(spark, data_dir, "feed_lines"), URL_LIST_FILE_PATTERN).select("key").distinct()
    listed = listed.select(
        F.lit("list").alias("source"), F.col("key").alias("item"), F.lit(None).cast("string").alias("category"),
        F.col("key").alias("url"),
    )
    return feed.unionByName(crawl).unionByName(listed)


def fetch_shop_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fetch: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Fetch the images of :func:`shop_images`, store them by source and category, and return every outcome."""
    plan = shop_images(spark, data_dir)
    if fetch:
        fetched = fetch(plan)
    else:
        plan = saved_table(plan, "shop_image_plan")  # read twice, and both times it must name the same addresses
        fetched = from_answers(plan, drop_unasked(read_table(spark, data_dir, "image_host"), plan))
    target = f"{out_dir or work_path(spark, 'shop_images', data_dir)}/fetch-{uuid.uuid4().hex}"
    return _store(fetched, target, ["source", "category"]).select(
        "source", "item", "category", "url", "status", "error", "length"
    )
