"""Web archives: write pages as WARC records, and read archives back from segmented records.

A page is stored as the HTTP answer it came in, its body in chunked framing. Long answers are cut in segments,
one record each. Equal payloads are stored once; later pages with the same payload refer to the first.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.llm.tables import broadcast_if_small, stored

#: Most bytes of an answer in one record, and of a body in one chunk.
SEGMENT, CHUNK = 65_536, 16_384
#: Most records in one file. With the segment size, it bounds what a reading task holds of a file.
RECORDS = 2_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of binary data in base 32, upper case, without a prefix."""

    def spelled(code: Column) -> Column:
        letters = []
        for part in range(4):  # 5 bytes are 8 letters
            number = F.conv(F.substring(code, part * 10 + 1, 10), 16, 10).cast("long")
            for bits in range(35, -1, -5):
                place = F.shiftright(number, bits).bitwiseAND(F.lit(31)).cast("int") + 1
                letters.append(F.substring(F.lit(BASE32), place, F.lit(1)))
        return F.concat(*letters)

    # Inside an array the hash is computed once, not once per letter.
    return F.transform(F.array(F.sha1(payload)), spelled)[0]


def _piece(data: Column, start: Column, size: int) -> Column:
    """Bytes of binary ``data`` from ``start``, counted from 0, as a string of the same bytes."""
    return F.substring(data, (start + 1).cast("int"), F.lit(size)).cast("string")


def page_records(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """One row per WARC record, in a column ``value``. See :func:`write_archives`."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    first = (
        rows.where(F.length("payload") >= least_revisit).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(broadcast_if_small(stored(first), 64), "digest", "left")
    again = (F.col("first").isNotNull()) & ~F.col("page_id").eqNullSafe(F.col("first"))
    size = F.length("payload")
    chunks = F.transform(
        F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(CHUNK))).otherwise(F.array().cast("array<int>")),
        lambda at: F.concat(F.hex(F.least(F.lit(CHUNK), size - at)), F.lit("\r\n"), _piece(F.col("payload"), at, CHUNK), F.lit("\r\n")),
    )
    body = F.when(F.col("again"), F.lit("")).otherwise(F.concat(F.array_join(chunks, ""), F.lit("0\r\n\r\n")))
    number = F.monotonically_increasing_id().cast("string")
    rows = rows.withColumn("again", again).select(
        "page_id", "url", "digest", "first", "again", F.concat(F.lit(HTTP_HEAD), body).cast("binary").alias("answer"),
        F.md5(F.concat_ws(" ", F.lit("record"), F.col("page_id").cast("string"), number)).alias("name"),
    )
    parts = F.ceil(F.length("answer") / SEGMENT).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    rows = rows.withColumn("block", _piece(F.col("answer"), (F.col("part") - 1) * SEGMENT, SEGMENT))

    def uuid(name: Column) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))

    later, cut = F.col("part") > 1, F.col("parts") > 1
    origin = uuid(F.col("name"))
    fields = {
        "WARC-Type": F.when(later, "continuation").when(F.col("again"), "revisit").otherwise("response"),
        "WARC-Record-ID": F.when(later, uuid(F.md5(F.concat_ws(" ", "name", "part")))).otherwise(origin),
        "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20]", ""),
        "WARC-Payload-Digest": F.when(~later, F.concat(F.lit("sha1:"), "digest")),
        "WARC-Profile": F.when(~later & F.col("again"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Segment-Number": F.when(cut, F.col("part").cast("string")),
        "WARC-Segment-Origin-ID": F.when(later, origin),
        "WARC-Segment-Total-Length": F.when(later & (F.col("part") == F.col("parts")), F.length("answer").cast("string")),
        "Page-ID": F.when(~later, F.col("page_id").cast("string")),
        "Refers-To-Page-ID": F.when(~later & F.col("again"), F.col("first").cast("string")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null if the value is
    return rows.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), "block").alias("value"))


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files to a new folder.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with the smallest id is a response
    record and the others are revisit records without a payload; repeats of that page's row are responses too.
    A null html is an empty payload. A null id is written as none and never the smallest.
    """
    # Two line ends close a record, so Spark's text writer can write archives.
    records = page_records(pages, least_revisit)
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS).text(folder, compression="gzip")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive, gzipped or not."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    at = 0
    while data.startswith(b"WARC/", at):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4
    if at < len(data):
        raise ValueError(f"no record begins at byte {at}")


def http_payload(answer: bytes) -> bytes:
    """Body of an HTTP answer, without its chunked framing if it has one."""
    head, _, body = answer.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while at < len(body):
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        out.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(out)


@F.pandas_udf(T.BinaryType())
def decoded(answers: pd.Series) -> pd.Series:
    return answers.map(http_payload)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages from the WARC files of a folder, one row per response or revisit record.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for a revisit) and
    ``complete``. Segments are put together by the record they continue, in the order of their numbers. If one
    is missing, or the lengths do not add up to the total, ``complete`` is false and the payload null.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = [
                    (f.get("warc-segment-origin-id", f["warc-record-id"]), int(f.get("warc-segment-number", 0)),
                     int(f.get("warc-segment-total-length", 0)), f["warc-type"], f.get("page-id"),
                     f.get("warc-target-uri"), f.get("refers-to-page-id"), block)
                    for f, block in parse_records(data)
                ]
                yield pd.DataFrame(rows, columns=["origin", "number", "total", "type", "page", "url", "refers", "block"])

    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInPandas(
        parse, "origin string, number int, total long, type string, page string, url string, refers string, block binary"
    )
    whole = records.where("number = 0").select("type", "page", "url", "refers", "block", F.lit(True).alias("complete"))
    head = F.struct("type", "page", "url", "refers")
    cut = (
        records.where("number > 0").groupBy("origin")
        .agg(
            F.min(F.when(F.col("number") == 1, head)).alias("head"), F.max("total").alias("total"), F.max("number").alias("last"),
            F.count("*").alias("n"), F.sum(F.length("block")).alias("bytes"),
            F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
        )
        .where("head is not null")
        .select(
            "head.*", F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary").alias("block"),
            ((F.col("n") == F.col("last")) & (F.col("bytes") == F.col("total"))).alias("complete"),
        )
    )
    payload = F.when((F.col("type") != "revisit") & F.col("complete"), decoded("block"))
    return whole.union(cut).select(
        F.col("page").cast("long").alias("page_id"), "url", F.col("type").alias("record_type"),
        F.col("refers").cast("long").alias("refers_to"), payload.alias("payload"), "complete",
    )
