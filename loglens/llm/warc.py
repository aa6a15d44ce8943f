"""WARC archives: write page captures, read any archive, assemble transactions.

A capture is written as three neighbouring records: the request, the response (or a
revisit, if its payload was archived before) and metadata. Request and metadata name
the response in ``WARC-Concurrent-To``, and reading joins them again through it.
Archives are gzipped WARC 1.1, written and read through Spark's own file access;
plain archives can be read as well.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import Workspace

#: Archives are cut at about this many bytes before compression; a reading task holds one at a time.
ARCHIVE_BYTES = 32 << 20
_HEX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n\r\n"

RECORDS = ("record_id string, type string, target_uri string, date string, concurrent_to string, "
           "refers_to string, payload_digest string, payload_bytes long, headers map<string,string>, "
           "payload binary")


def sha1_base32(data: Column) -> Column:
    """The bare upper-case base32 form of a SHA-1 digest."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX_32, _BASE_32)


def _record(kind: Column, suffix: str, fields: list[Column], content_type: str, block: Column) -> Column:
    head = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind),
            F.concat(F.lit("WARC-Record-ID: <urn:page:"), "_key", F.lit(f"{suffix}>")), *fields,
            F.lit(f"Content-Type: {content_type}"),
            F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *head), F.lit(_END), block)


def write_captures(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) as archives below ``path``.

    Of the rows with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the smallest page_id is stored as a response and the others as revisits of it,
    without the payload. A null html is an empty payload, a null url ``about:blank``,
    and control characters of a url are dropped. Rows that repeat a page_id and its
    payload are all responses; a row without page_id gets a number of its own.
    """
    work = Workspace(pages.sparkSession, "warc-writer")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("bytes"),
                        sha1_base32(html).alias("digest"))
    first = work.store(rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"), F.max("bytes").alias("bytes")), "payloads")
    n, size = first.agg(F.sum("n"), F.sum("bytes")).first()
    per_archive = max(1, int(archive_bytes / (1500 + (size or 0) / (n or 1))))
    joined = rows.join(first.select("digest", "first"), "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "")
    t = joined.select(
        F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("unnamed-"), F.monotonically_increasing_id()))
        .alias("_key"), revisit.alias("revisit"), "first", "digest", "bytes", uri.alias("uri"),
        F.when(revisit, "").otherwise(F.col("html")).alias("body"))
    base = [F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), "uri")]
    about = [*base, F.concat(F.lit("WARC-Concurrent-To: <urn:page:"), "_key", F.lit(">"))]
    request = _record(F.lit("request"), ":request", about, "application/http;msgtype=request", F.concat(
        F.lit("GET "), "uri", F.lit(f" HTTP/1.1{_END}")))
    response = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"), "",
        [*base, F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
         F.when(F.col("revisit"), F.concat(
             F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                   "WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")))],
        "application/http;msgtype=response", F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            F.col("bytes").cast("string"), F.lit(_END), "body"))
    metadata = _record(F.lit("metadata"), ":metadata", about, "application/warc-fields",
                       F.concat(F.lit("page-id: "), "_key", F.lit("\r\n")))
    t.select(F.concat_ws(_END, request, response, metadata).alias("value")).write.option(
        "lineSep", _END).option("maxRecordsPerFile", per_archive).option("compression", "gzip").text(path)


def _fields(raw: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first of repeated names counts."""
    out: dict[str, str] = {}
    for line in raw.split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if colon:
            out.setdefault(name.decode("utf-8", "replace").strip().lower(), value.decode("utf-8", "replace").strip())
    return out


def _unzipped(data: bytes) -> bytes:
    """The content of a gzip file of one or more members, as far as it goes."""
    parts = []
    with gzip.open(io.BytesIO(data)) as f:
        try:
            while part := f.read1(1 << 20):
                parts.append(part)
        except EOFError:
            pass
    return b"".join(parts)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of a plain or gzipped archive, in the columns of ``RECORDS``. What is
    cut off at the end of a damaged archive is given as far as it goes."""
    if data.startswith(b"\x1f\x8b"):
        data = _unzipped(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        start = data.find(b"\r\n\r\n", at)
        if start < 0:
            return
        head = _fields(data[at:start])
        length = int(head.get("content-length", "0"))
        block = data[start + 4:start + 4 + length]
        at = start + 4 + length
        fields, size = head, length
        if "application/http" in head.get("content-type", ""):
            http, _, block = block.partition(b"\r\n\r\n")
            fields = _fields(http)
            size = int(fields.get("content-length", len(block))) if head.get("warc-type") == "revisit" else len(block)
        elif head.get("content-type", "") == "application/warc-fields":
            fields = _fields(block)
        yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-date"),
               head.get("warc-concurrent-to"), head.get("warc-refers-to"),
               (head.get("warc-payload-digest") or "").removeprefix("sha1:") or None, size,
               list(fields.items()), block)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    text = pa.string()
    types = [text] * 7 + [pa.int64(), pa.map_(text, text), pa.binary()]
    for batch in batches:
        for data in batch.column("content"):
            rows = list(parse_archive(data.as_py()))
            for i in range(0, len(rows), 1000):
                columns = zip(*rows[i:i + 1000], strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, in the columns of ``RECORDS``.
    ``payload_bytes`` of a revisit is the length its HTTP header states."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its ``requests`` and ``metadata``
    records nested as arrays of structs.

    Records belong together if one names the other in ``WARC-Concurrent-To``; either
    side may carry the field. A capture without request or metadata has empty arrays;
    requests and metadata that name no archived response are left out. Repeated
    response records give a row each.
    """
    group = F.coalesce("concurrent_to", "record_id").alias("_capture")
    main = records.where(F.col("type").isin("response", "revisit")).select("*", group)
    part = F.struct("record_id", "target_uri", "date", "headers")
    pick = lambda kind: F.coalesce(F.collect_list(F.when(F.col("type") == kind, part)), F.array())
    rest = records.where(F.col("type").isin("request", "metadata")).select(
        group, "type", "record_id", "target_uri", "date", "headers").groupBy("_capture").agg(
        pick("request").alias("requests"), pick("metadata").alias("metadata"))
    return main.join(rest, "_capture", "left").drop("_capture", "concurrent_to")
