"""Web archives in which a payload is stored once and its repeats are revisit records."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.llm.tables import read, stored
from gridmetrics.session import run_dir

#: Smaller payloads are stored each time: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 5_000
RECORD_ID, PROFILE = "urn:page:", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_headers(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, payload_digest, payload_bytes): what revisit records need to know, without payloads."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(F.col("page_id").cast("long"), "url", F.sha1(html).alias("payload_digest"),
                        F.octet_length(html).cast("long").alias("payload_bytes"))


def revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Rows (page_id, payload_digest, refers_to, refers_to_url) for the pages whose payload another page's response holds.

    Of equal payloads of at least `min_bytes`, the page with the largest id keeps
    the response.  Only headers are shuffled, by payload digest, and equal
    payloads are combined before the shuffle.  Of rows with one page_id, only those with this payload revisit it.
    """
    originals = headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest").agg(
        F.max_by("url", "page_id").alias("refers_to_url"), F.max("page_id").alias("refers_to"),
        F.count(F.lit(1)).alias("n")).where("n > 1")
    return headers.join(originals, "payload_digest").where("page_id < refers_to").select(
        "page_id", "payload_digest", "refers_to", "refers_to_url").distinct()


def _field(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks inside a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")),
                      F.lit(""))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write `pages` (page_id, url, html) as WARC 1.1 files, compressed, one record for each row.

    Null html is an empty payload.  A record ends with two line breaks, which the
    text writer puts between records, so the files are written by Spark to any
    storage it reaches.
    """
    headers = stored(payload_headers(pages), "payload-headers")
    html = F.coalesce("html", F.lit(""))
    body = F.when(F.col("refers_to").isNull(), html).otherwise("")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length(html), F.lit("\r\n\r\n"))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), c, F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        _field("WARC-Record-ID", urn(F.coalesce(F.col("page_id").cast("string"), F.lit("")))), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _field("WARC-Refers-To", urn(F.col("refers_to"))), _field("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
        _field("WARC-Profile", F.when(F.col("refers_to").isNotNull(), PROFILE)),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.octet_length(body)), F.lit("\r\n"), http, body)
    (pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html.cast("binary")).alias("payload_digest"))
          .join(revisits(headers, min_bytes), ["page_id", "payload_digest"], "left")
          .select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
          .option("compression", "gzip").text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and payload of each record of one archive file, compressed or not."""
    f = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := f.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = {}
        while line := f.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = f.read(int(fields["content-length"]))
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows (page_id, url, record_type, payload_digest, payload, refers_to) of the archives under `path`.

    A response whose payload does not match its digest fails the read.
    """
    number = lambda urn: int(urn[len(RECORD_ID) + 1:-1]) if urn and urn[len(RECORD_ID) + 1:-1] else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "payload_digest", "payload", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, payload in parse_records(content.as_py()):
                    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                    rows.append((number(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, digest,
                                 payload if kind == "response" else None, number(fields.get("warc-refers-to"))))
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, payload_digest string, "
                                   "payload binary, refers_to long")


def resolve(records: DataFrame) -> DataFrame:
    """Rows (page_id, payload_bytes, payload_digest, record_type, refers_to): revisits joined to their responses."""
    headers = stored(records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                    "payload_digest", "record_type", "refers_to"), "record-headers")
    originals = headers.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("original_bytes")).distinct()
    return headers.join(originals, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and say where each page's payload is."""
    path = run_dir(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return resolve(read_archives(spark, path))
