"""Web captures as WARC archives, and the archives' records assembled into one row per capture.

``write_archives`` turns each capture into three records: the response (or,
for a payload that another capture already stores, a revisit), the request
and a metadata record. The last two name the first in ``WARC-Concurrent-To``.
``read_archives`` parses archives back into one row per record, and
``assemble_captures`` joins the records of a transaction through their
concurrent-to identifiers.

The writer is a text sink: a record ends with two line breaks, which is the
sink's line separator, so Spark's own committer writes the files and a lost
task leaves no half-written archive behind.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads shorter than this are always stored: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1000
# A parsed batch is handed on once it holds this many payload bytes.
BATCH_BYTES = 16 << 20
CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_TYPES = ["response", "revisit", "resource"]

RECORD_SCHEMA = """record_id string, record_type string, target_uri string, record_date string,
    concurrent_to array<string>, payload_digest string, refers_to_uri string,
    http_headers map<string,string>, fields map<string,string>, payload binary"""


def write_archives(captures: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes ``captures (key, uri, payload)`` as gzipped WARC files under ``folder``.

    Of captures with equal payloads of at least ``min_revisit_bytes`` UTF-8
    bytes, the one with the largest key keeps the payload and the others
    revisit it; rows that repeat that key keep it too. A null payload is
    empty, a null uri is written without a target, a null key has no key
    field and counts as the smallest. Other columns are ignored.
    """
    spark = captures.sparkSession
    hashed = captures.select(
        "key",
        F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\x00-\x20]", "").alias("uri"),
        F.coalesce("payload", F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload")})
    # Written first, so that the join below is planned with the table's real size:
    # payloads only move when the repeated digests are too many to broadcast.
    repeated = (
        hashed.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(F.struct("key", "uri")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    repeated.write.parquet(f"{folder}/repeated")
    records = (
        hashed.join(spark.read.parquet(f"{folder}/repeated"), "digest", "left")
        .withColumn("revisit", F.col("first").isNotNull() & ~F.col("first.key").eqNullSafe(F.col("key")))
        .withColumns({c: F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")) for c in ("id", "request_id", "meta_id")})
        .select(F.explode(F.array(_capture_record(), _request_record(), _metadata_record())).alias("value"))
    )
    records.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(f"{folder}/archive")


def _lines(*pairs: tuple[str, Column | str]) -> Column:
    """Header lines ``name: value``; a pair whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in pairs]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF))


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *more: tuple[str, Column | str]) -> Column:
    head = _lines(
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.when(F.col("uri") != "", F.col("uri"))),
        *more,
        ("Content-Type", content_type),
        ("Content-Length", F.octet_length(block)),
    )
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), head, F.lit(CRLF), block)


def _capture_record() -> Column:
    revisit = F.col("revisit")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}"),
        _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("bytes"))),
        F.lit(CRLF),
    )
    return _record(
        F.when(revisit, "revisit").otherwise("response"),
        F.col("id"),
        "application/http;msgtype=response",
        F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.uri"))),
    )


def _request_record() -> Column:
    host = F.regexp_extract("uri", r"^[a-z]+://([^/?#]*)", 1)
    path = F.regexp_extract("uri", r"^[a-z]+://[^/?#]*([^#]*)", 1)
    block = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(CRLF * 2))
    return _record("request", F.col("request_id"), "application/http;msgtype=request", block, ("WARC-Concurrent-To", F.col("id")))


def _metadata_record() -> Column:
    fields = _lines(
        ("capture-key", F.col("key")),
        ("payload-stored-by", F.when(F.col("revisit"), F.col("first.key"))),
    )
    return _record("metadata", F.col("meta_id"), "application/warc-fields", fields, ("WARC-Concurrent-To", F.col("id")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``, gzipped or plain.

    ``payload`` is the block without its HTTP headers; ``fields`` holds the
    entries of a ``application/warc-fields`` block. A file without records
    gives no rows; one cut short raises an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*part-*").load(f"{folder}/archive")
    return files.select("content").mapInPandas(_parse_files, RECORD_SCHEMA)


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["record_id", "record_type", "target_uri", "record_date", "concurrent_to", "payload_digest",
             "refers_to_uri", "http_headers", "fields", "payload"]
    rows, held = [], 0
    for batch in batches:
        for content in batch["content"]:
            for row in parse_records(content):
                rows.append(row)
                held += len(row[-1])
                if held >= BATCH_BYTES or len(rows) >= 10_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=names)


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, decompressed as they are read."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:60]!r}")
        head, concurrent = {}, []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
            if name.lower() == "warc-concurrent-to":
                concurrent.append(value.strip())
        size = int(head["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {head.get('warc-record-id')} is cut short")
        kind, http, fields = head.get("content-type", ""), None, None
        if kind.startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            http = _named(top.partition(b"\r\n")[2])
        elif kind.startswith("application/warc-fields"):
            fields = _named(block)
        yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"), head.get("warc-date"),
               concurrent, head.get("warc-payload-digest"), head.get("warc-refers-to-target-uri"), http, fields, block)


def _named(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines() if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` with its ``requests`` and ``metadata`` records.

    A capture is a response, revisit or resource record. Another record
    belongs to it if either names the other in its concurrent-to
    identifiers, or if it names a record that does (a metadata record that
    points at the request). Captures without such records get empty lists;
    records that lead to no capture are left out.
    """
    is_capture = F.col("record_type").isin(CAPTURE_TYPES)
    ids = records.select("record_id", is_capture.alias("is_capture"), "concurrent_to").checkpoint()
    named = ids.select("record_id", "is_capture", F.explode("concurrent_to").alias("other"))
    links = named.select(F.col("record_id").alias("member"), "other").union(
        named.select(F.col("other").alias("member"), F.col("record_id").alias("other"))
    )
    captures = ids.where("is_capture").select(F.col("record_id").alias("other"), F.col("record_id").alias("capture_id"))
    direct = links.join(captures, "other").select("member", "capture_id")
    through = links.join(direct.withColumnRenamed("member", "other"), "other").select("member", "capture_id")
    # A record reached both ways, or through several links, belongs to the capture once.
    members = direct.union(through).distinct().withColumnRenamed("member", "record_id")
    others = (
        records.where(~is_capture)
        .join(members, "record_id")
        .groupBy("capture_id")
        .agg(*[
            F.collect_list(F.when(F.col("record_type") == kind, F.struct("record_id", "http_headers", "fields", "payload"))).alias(name)
            for kind, name in (("request", "requests"), ("metadata", "metadata"))
        ])
    )
    capture = F.struct(*[c for c in records.columns if c not in ("concurrent_to", "fields")]).alias("capture")
    return (
        records.where(is_capture)
        .select(F.col("record_id").alias("capture_id"), capture)
        .join(others, "capture_id", "left")
        .select("capture_id", "capture", *[F.coalesce(c, F.array()).alias(c) for c in ("requests", "metadata")])
    )
