"""Web pages in WARC files, with a two-level index to read single captures back.

Spark's text writer makes the files, so they can lie in any store it writes to.
Captures are sorted by their URL with the host reversed (``org,example)/page``),
packed into compressed blocks, and a sparse directory keeps each block's first
and last key. A search finds the block in the directory, the capture in the
block, and reads only that capture's range of its file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import checkpoint_root, materialize, run_folder, ship_package
from caseflow.sources.tables import read_table

BREAK = "\r\n"
INDEX_BLOCK = 2000
DIRECTORY_SLICE = 1_000_000
BROADCAST_RANGES = 1_000_000


def base32_digest(text: Column) -> Column:
    """SHA-1 in upper-case base 32, from its hexadecimal form five bytes at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                  file_records: int = 4000) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of pages with the same content of at least ``least_bytes``, the one with the
    largest id is stored whole and the others refer to it. A null text or URL is
    an empty one; a row without an id is always stored whole.
    """
    held = pages.select(F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    held = held.select("*", base32_digest(F.col("html")).alias("digest"), F.octet_length("html").alias("size"))
    originals = (held.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original")))
    named = held.join(originals, "digest", "left").withColumn(
        "revisit", F.coalesce((F.col("original") != F.col("page_id")) & (F.col("size") >= least_bytes), F.lit(False)))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    "size", F.lit(BREAK * 2))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    kind = F.when(F.col("revisit"), F.concat(F.lit("revisit" + BREAK + "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                                                   "identical-payload-digest" + BREAK + "WARC-Refers-To: <urn:page:"),
                                             "original", F.lit(">"))).otherwise("response")
    record = F.concat(F.lit(f"WARC/1.1{BREAK}WARC-Type: "), kind, F.lit(f"{BREAK}WARC-Record-ID: <urn:page:"), page,
                      F.lit(f">{BREAK}WARC-Date: {date}{BREAK}WARC-Target-URI: "), "url",
                      F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), "digest",
                      F.lit(f"{BREAK}Content-Type: application/http;msgtype=response{BREAK}Content-Length: "),
                      F.octet_length("block"), F.lit(BREAK * 2), "block")
    (named.withColumn("block", block).select(record.alias("value")).write.option("lineSep", BREAK * 2)
     .option("maxRecordsPerFile", file_records).text(f"{path}/records"))


def url_key(url: str) -> str:
    """The URL with its host reversed, so that a site's pages and subdomains sort together."""
    rest = url.split("://", 1)[-1]
    cut = min((k for k in map(rest.find, "/?#") if k >= 0), default=len(rest))
    host = rest[:cut].rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + rest[cut:]


def headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """The header fields at ``start`` and where the block after them begins."""
    end = data.index(b"\r\n\r\n", start)
    lines = data[start:end].decode("utf-8").split(BREAK)[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, at, found = content.as_py(), 0, []
            while at < len(data):
                fields, block = headers(data, at)
                end = block + int(fields["Content-Length"])
                found.append((url_key(fields["WARC-Target-URI"]), path.as_py(), at, end - at))
                at = end + 4
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["key", "file", "start", "size"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive sorted entries as compressed lines, with the keys at both ends."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, len(batch), INDEX_BLOCK):
            part = [list(row.values()) for row in batch.slice(at, INDEX_BLOCK).to_pylist()]
            packed = zlib.compress("\n".join(map(json.dumps, part)).encode())
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (number, part[0][0], part[-1][0], packed)],
                                             ["block", "first_key", "last_key", "entries"])
            number += 1


def index_archive(spark: SparkSession, path: str) -> None:
    """Write the index of the archive under ``path`` beside its records."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(f"{path}/records").select("path", "content")
    entries = files.mapInArrow(_entries, "key string, file string, start long, size long")
    (entries.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
     .mapInArrow(_blocks, "block long, first_key string, last_key string, entries binary").write.parquet(f"{path}/index"))


def _in_directory(sent):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, firsts, lasts = sent.value
        for batch in batches:
            keys = sorted({url_key(u) for u in batch.column(0).to_pylist()})
            found = [(numbers[k], key) for key in keys for k in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["block", "key"])
    return find


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed, keys in zip(batch.column(0), batch.column(1)):
            entries = [json.loads(line) for line in zlib.decompress(packed.as_py()).split(b"\n")]
            held = [entry[0] for entry in entries]
            found = [e[1:] for key in sorted(set(keys.as_py())) for e in entries[bisect_left(held, key):bisect_right(held, key)]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["file", "start", "size"])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, ranges in zip(batch.column(0), batch.column(1)):
            data, rows = memoryview(content.as_buffer()), []
            for span in ranges.as_py():
                record = bytes(data[span["start"]:span["start"] + span["size"]])
                fields, block = headers(record, 0)
                page, body = headers(record, block)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To", "<urn:page:>")[10:-1]
                if kind == "response" and base64.b32encode(hashlib.sha1(record[body:]).digest()).decode() != digest:
                    raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
                name = fields["WARC-Record-ID"][10:-1]
                rows.append((int(name) if name else None, int(page["Content-Length"]), digest, kind,
                             int(refers) if refers else None, fields["WARC-Target-URI"], record[body:].decode("utf-8")))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"])


def read_captures(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in the first column of ``urls``, each once, checked against its digest.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (of the full
    content), ``record_type``, ``refers_to``, ``url`` and ``html`` (empty for a
    capture that refers to another). The directory is searched in slices of
    bounded size.
    """
    ship_package(spark)
    checkpoint_root(spark)
    index = spark.read.parquet(f"{path}/index")
    slices = -(-index.count() // DIRECTORY_SLICE) or 1
    wanted = urls.select(F.coalesce(F.col(urls.columns[0]), F.lit(""))).distinct()
    places = None
    for part in range(slices):
        rows = sorted(tuple(r) for r in index.where(F.col("block") % slices == part).select("first_key", "last_key", "block").collect())
        sent = spark.sparkContext.broadcast(([r[2] for r in rows], [r[0] for r in rows], [r[1] for r in rows]))
        found = wanted.mapInArrow(_in_directory(sent), "block long, key string")
        places = found if places is None else places.unionByName(found)
    keys = places.groupBy("block").agg(F.collect_set("key").alias("keys"))
    spans = materialize(
        index.join(keys, "block").select("entries", "keys").mapInArrow(_in_blocks, "file string, start long, size long")
        .groupBy("file").agg(F.collect_list(F.struct("start", "size")).alias("ranges")))
    if (spans.agg(F.sum(F.size("ranges"))).first()[0] or 0) <= BROADCAST_RANGES:
        spans = F.broadcast(spans)
    files = spark.read.format("binaryFile").load(f"{path}/records").select(F.col("path").alias("file"), "content")
    return files.join(spans, "file").select("content", "ranges").mapInArrow(
        _ranges, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string")


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table, index it, and read every capture back."""
    pages, path = read_table(spark, folder, "pages"), run_folder(spark, "archive")
    write_archive(pages, path)
    index_archive(spark, path)
    return read_captures(spark, path, pages.select(F.regexp_replace("url", r"[\r\n]", ""))).drop("html")
