"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets.  Doubles are rounded to 6 places, arrays
compared element by element, timestamps as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from collections import Counter

TABLES = [
    "categories", "products", "catalog_lines", "feed_lines", "listing_pages", "images", "image_boxes",
    "image_vectors", "saved_scores", "checkpoints", "requests",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    missing = [c for c in columns if c not in rel.columns]
    assert not missing, f"DuckDB result lacks {missing}; has {rel.columns}"
    rows = rel.select(*[duckdb.ColumnExpression(c) for c in columns]).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def assert_same(df, con, sql: str):
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    if got != want:
        g, w = Counter(got), Counter(want)
        extra = list((g - w).elements())[:5]
        lacking = list((w - g).elements())[:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(want)} DuckDB rows\nonly in Spark: {extra}\nonly in DuckDB: {lacking}"
        )
