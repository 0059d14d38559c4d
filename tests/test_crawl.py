import datetime as dt
import os
import tempfile

import pytest

from shelfsort.plans import crawl

SCHEMA = "page_id long, crawl_id long, url string, sectid string, page int, fetched_at timestamp, status int, html string"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def listing(items):
    """A made-up listing page: items are (id or None, name, suffix)."""
    lis = []
    for pid, name, suffix in items:
        img = "" if pid is None else f'<div class="prd-img"><img src="//img.example/{pid}{suffix}.jpg"></div>'
        lis.append(f'<li><a href="#">{img}<div class="prd-info"><p class="prd-name">{name}</p></div></a></li>')
    return "<html><body><ul>" + "".join(lis) + "</ul></body></html>"


MENU = (
    '<div class="gnb"><ul><li><a href="/x?sectid=1&a=1">home</a></li></ul></div>'
    '<div class="category-group"><ul>'
    '<li><span class="items"><a href="/s?sectid=11&amp;l=1">Shoes &amp; Bags</a></span></li>'
    '<li><span class="items"><a href="/s?sectid=12">no amp</a></span></li>'
    '<li><span class="items"><a href="/s?other=1&x">no id</a></span></li>'
    '<li><span class="items"><a href="/s?sectid=13&amp;l=3"> 가방 </a></span></li>'
    "</ul></div>"
)


@pytest.fixture(scope="module")
def pages_dir(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    rows = [
        (1, 7, "m", None, None, T0, 200, MENU),
        (2, 7, "m", None, None, T0 + dt.timedelta(hours=1), 200, MENU.replace("Shoes", "Later")),
        (10, 7, "u", "11", 1, T0, 200, listing([(101, "a　 b\n", "_O1"), (102, "c", "_L1"), (None, "d", "")])),
        (11, 7, "u", "11", 2, T0, 503, ""),
        (12, 7, "u", "11", 2, T0 + dt.timedelta(minutes=5), 200, listing([(101, "again", "_O1"), (103, "e", "_O1")])),
        (13, 7, "u", "11", 3, T0, 200, "<html><ul></ul></html>"),
        (14, 7, "u", "11", 4, T0, 200, listing([(104, "after empty", "_O1")])),
        (20, 7, "u", "13", 1, T0, 200, listing([(201, "x", "_O1")] * 3)),
        (21, 7, "u", "13", 2, T0, 200, listing([(202, "y", "_O1")] * 2)),
        (22, 7, "u", "13", 3, T0, 200, listing([(203, "z", "_O1")])),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/listing_pages.parquet")
    return folder


def test_extract_categories(spark, pages_dir):
    got = sorted(tuple(r) for r in crawl.extract_categories(spark, pages_dir).collect())
    assert got == [(1, 1, "11", "Shoes & Bags"), (1, 2, "13", " 가방 "), (2, 1, "11", "Later & Bags"), (2, 2, "13", " 가방 ")]


def test_crawl_categories_first_wins_and_rerun(spark, pages_dir):
    root = tempfile.mkdtemp(prefix="crawl-")
    first = sorted(tuple(r) for r in crawl.crawl_categories(spark, pages_dir, root).collect())
    assert first == [("11", "Shoes & Bags"), ("13", " 가방 ")]
    assert sorted(tuple(r) for r in crawl.crawl_categories(spark, pages_dir, root).collect()) == first


def test_extract_listings(spark, pages_dir):
    got = sorted(tuple(r) for r in crawl.extract_listings(spark, pages_dir).where("page_id = 10").collect())
    assert got == [(10, 1, "11", 1, "101", "a b", "//img.example/101_O1.jpg")]


def test_items_stay_in_the_tasks_that_parse_them(spark, pages_dir):
    assert "Exchange" not in crawl.extract_listings(spark, pages_dir)._jdf.queryExecution().executedPlan().toString()


def test_items_keep_missing_pages_but_need_a_page_id(spark):
    folder = tempfile.mkdtemp(prefix="odd-pages-")
    html = listing([(1, "a", "_O1")])
    rows = [(1, 7, "u", "5", None, T0, 200, html), (None, 7, "u", "5", 1, T0, 200, html), (3, 7, "u", None, 1, T0, 200, html),
            (4, 7, "u", "5", 1, T0, None, html), (5, 7, "u", "5", 2, T0, 200, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/listing_pages.parquet")
    assert [tuple(r)[:5] for r in crawl.extract_listings(spark, folder).collect()] == [(1, 1, "5", None, "1")]
    assert crawl.cap_listing_pages(spark, folder).count() == 0


def test_cap_listing_pages(spark, pages_dir):
    got = sorted(tuple(r) for r in crawl.cap_listing_pages(spark, pages_dir, cap=4).collect())
    assert got == [
        (7, "11", 1, 10, 3, 1, 0),
        (7, "11", 2, 12, 2, 2, 1),
        (7, "13", 1, 20, 3, 3, 0),
        (7, "13", 2, 21, 2, 2, 3),
    ]


def test_cap_worked_example(spark):
    folder = tempfile.mkdtemp(prefix="cap-")
    sizes = [6000, 4000, 50, 50]
    rows = [(i, 1, "u", "5", i, T0, 200, listing([(900000 + i * 10000 + j, "n", "_O1") for j in range(n)]))
            for i, n in enumerate(sizes, start=1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/listing_pages.parquet")
    got = [r["page"] for r in crawl.cap_listing_pages(spark, folder).orderBy("page").collect()]
    assert got == [1, 2, 3]


def test_crawl_listings(spark, pages_dir):
    root = tempfile.mkdtemp(prefix="crawl-")
    got = sorted(tuple(r) for r in crawl.crawl_listings(spark, pages_dir, cap=4, root=root).collect())
    assert got == [
        ("101", "a b", "11", "http://img.example/101_O1.jpg"),
        ("103", "e", "11", "http://img.example/103_O1.jpg"),
        ("201", "x", "13", "http://img.example/201_O1.jpg"),
        ("202", "y", "13", "http://img.example/202_O1.jpg"),
    ]


def test_stored_pages_parse(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    cats = crawl.extract_categories(spark, data_dir)
    assert cats.count() > 0
    items = crawl.extract_listings(spark, data_dir)
    assert items.where("product_name IS NULL OR product_name <> trim(product_name)").count() == 0
    kept = crawl.cap_listing_pages(spark, data_dir)
    assert kept.where("products_before > 10000").count() == 0


def test_crawl_listings_rerun_adds_nothing(spark, pages_dir):
    root = tempfile.mkdtemp(prefix="crawl-")
    first = sorted(tuple(r) for r in crawl.crawl_listings(spark, pages_dir, cap=4, root=root).collect())
    again = sorted(tuple(r) for r in crawl.crawl_listings(spark, pages_dir, cap=4, root=root).collect())
    assert first == again and len({r[0] for r in first}) == len(first)


def test_pages_are_parsed_a_few_at_a_time(spark):
    from shelfsort.plans.crawl import _items

    # A made-up listing page.
    html = '<ul><li><div class="prd-img"><img src="/1_O1.jpg"></div></li><li></li></ul>'
    items = _items(spark.createDataFrame([(1, html), (2, None)], "page_id long, html string"))
    assert "BatchEvalPython" in items._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, items.collect())) == [(1, 1, "/1_O1.jpg", None), (1, 2, None, None)]
