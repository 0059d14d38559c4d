"""Crawled shop pages: category links from menu pages, product items from listing pages, page capping
and the crawled category and product tables.

Pages are parsed one by one with the standard-library HTML parser; the parser only returns raw elements.  Section ids,
product ids, white space, numbering, the page cap and first-wins inserts are
Spark expressions, windows and aggregates.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort.functions import html_pages
from shelfsort.functions.text import collapse_whitespace
from shelfsort.session import saved_table, work_path
from shelfsort.sources.keyed_store import KeyedStore, first_per_key
from shelfsort.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_CAP = 10_000


def _elements(pages: DataFrame, parse: Callable[[str | None], list[list]], number: str, fields: tuple[str, str]) -> DataFrame:
    """(page columns but html, number, *fields) for what ``parse`` finds in each page, numbered from 1 in document order."""
    # Pages go to the parser a hundred at a time, not by the thousands of an Arrow batch.
    found = F.udf(lambda html: [tuple(x) for x in parse(html)], f"array<struct<{fields[0]} string, {fields[1]} string>>", useArrow=False)
    columns = [c for c in pages.columns if c != "html"]
    listed = pages.select(*columns, F.posexplode(found("html")).alias("_pos", "_found"))
    return listed.select(*columns, (F.col("_pos") + 1).alias(number), *[F.col(f"_found.{f}").alias(f) for f in fields])


def _links(pages: DataFrame) -> DataFrame:
    return _elements(pages, html_pages.menu_links, "pos", ("href", "text"))


def _items(pages: DataFrame) -> DataFrame:
    return _elements(pages, html_pages.listing_items, "item_no", ("img_src", "raw_name"))


def menu_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every qualifying link of status-200 pages with its section id (null when the href has none)."""
    pages = read_table(spark, data_dir, "listing_pages").where(F.col("status") == 200)
    links = _links(pages.select("page_id", "html"))
    sectid = F.regexp_extract(F.coalesce("href", F.lit("")), r"sectid=([0-9]+)&", 1)
    return links.select("page_id", "pos", F.when(sectid != "", sectid).alias("sectid"), F.col("text").alias("category_name"))


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category links with a section id, numbered per page from 1 in document order."""
    kept = menu_links(spark, data_dir).where(F.col("sectid").isNotNull())
    # Links of one page: a small window partition.
    link_no = F.row_number().over(Window.partitionBy("page_id").orderBy("pos"))
    return kept.select("page_id", link_no.cast("int").alias("link_no"), "sectid", "category_name")


def crawl_categories(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The crawled category table: the first link of each section id (by fetch time, page, link) is inserted once."""
    links = menu_links(spark, data_dir)
    n_missing = links.where(F.col("sectid").isNull()).count()
    if n_missing:
        log.warning("%d category links have no section id", n_missing)
    fetched = read_table(spark, data_dir, "listing_pages").select("page_id", "fetched_at")
    ordered = extract_categories(spark, data_dir).join(fetched, "page_id")
    winners = first_per_key(ordered.select("sectid", "category_name", "fetched_at", "page_id", "link_no"), "sectid",
                            ["fetched_at", "page_id", "link_no"])
    store = KeyedStore(spark, f"{root or work_path(spark, 'crawl', data_dir)}/categories", "sectid",
                       "sectid string, category_name string")
    added, _ = store.insert_new(winners)
    log.info("categories added: %d", added.count())
    return store.table()


def listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item (li inside ul) of status-200 listing pages, with its section, page and parsed fields."""
    pages = read_table(spark, data_dir, "listing_pages").where(
        (F.col("status") == 200) & F.col("sectid").isNotNull() & F.col("page_id").isNotNull()
    )
    items = _items(pages.select("page_id", "sectid", "page", "html"))
    product_id = F.regexp_extract(F.coalesce("img_src", F.lit("")), r"/([0-9]+)_O1", 1)
    return items.select(
        "page_id", "item_no", "sectid", "page",
        F.when(product_id != "", product_id).alias("product_id"),
        collapse_whitespace(F.col("raw_name")).alias("product_name"),
        "img_src",
    )


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing items with an image whose source carries a product id."""
    return listing_items(spark, data_dir).where(F.col("product_id").isNotNull())


def cap_listing_pages(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per crawl and section, the pages kept: from page 1 until a missing or empty page, or over ``cap`` products.

    Only the latest status-200 fetch of each page counts.  A page is kept when
    every page before it was kept, it has items, and the products of earlier
    pages number at most ``cap``; windows run per (crawl, section), whose pages
    are few.
    """
    pages = read_table(spark, data_dir, "listing_pages").where(
        (F.col("status") == 200) & F.col("sectid").isNotNull() & F.col("page").isNotNull()
    )
    latest = pages.groupBy("crawl_id", "sectid", "page").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    # Counted in the tasks that parse the pages; the join below leaves out fetches that aren't the latest.
    counts = listing_items(spark, data_dir).groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.count_if(F.col("product_id").isNotNull()).cast("int").alias("n_products"),
    )
    section = Window.partitionBy("crawl_id", "sectid").orderBy("page")
    before = section.rowsBetween(Window.unboundedPreceding, -1)
    upto = section.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = (
        latest.join(counts, "page_id", "left")
        .withColumn("n_items", F.coalesce("n_items", F.lit(0)))
        .withColumn("n_products", F.coalesce("n_products", F.lit(0)))
        .withColumn("products_before", F.coalesce(F.sum("n_products").over(before), F.lit(0)).cast("bigint"))
        .withColumn(
            "_ok",
            (F.col("page") == F.row_number().over(section)) & (F.col("n_items") >= 1) & (F.col("products_before") <= cap),
        )
        .withColumn("_broken", F.sum((~F.col("_ok")).cast("int")).over(upto))
    )
    return scored.where(F.col("_broken") == 0).select(
        "crawl_id", "sectid", "page", "page_id", "n_items", "n_products", "products_before"
    )


def crawl_listings(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP, root: str | None = None) -> DataFrame:
    """The crawled product table: the first item of each product id on kept pages, inserted once."""
    # Saved, so that its size is known and Spark can broadcast it while it is small, instead of moving all items.
    kept = saved_table(cap_listing_pages(spark, data_dir, cap).select("crawl_id", "page_id"), "kept_pages")
    items = extract_listings(spark, data_dir).join(kept, "page_id")
    img = F.when(F.col("img_src").startswith("//"), F.concat(F.lit("http:"), F.col("img_src"))).otherwise(F.col("img_src"))
    rows = items.select(
        "product_id", "product_name", F.col("sectid").alias("product_cate"), img.alias("product_img"),
        "crawl_id", "sectid", "page", "item_no",
    )
    winners = first_per_key(rows, "product_id", ["crawl_id", "sectid", "page", "item_no"])
    store = KeyedStore(
        spark, f"{root or work_path(spark, 'crawl', data_dir)}/products", "product_id",
        "product_id string, product_name string, product_cate string, product_img string",
    )
    added, _ = store.insert_new(winners)
    for r in added.groupBy("product_cate").count().limit(10_000).collect():
        log.info("section %s: %d products added", r["product_cate"], r["count"])
    return store.table()
