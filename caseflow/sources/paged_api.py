"""A Spark data source for the remote paged JSON service.

The service answers ``$limit``/``$offset``/``$order``/``$where`` queries with a
JSON array of flat objects; the records of a creation-date window are read page
by page until an empty page. As a Python data source the paging is spread over
Spark tasks: with ``partitions`` = n, task i reads pages i, i + n, i + 2n ... and
stops at its first empty page (pages past the end are all empty), so n bounds
the number of concurrent requests against the service.

Options:

* ``url``: the service endpoint (``http(s)://``), or ``file://`` + a folder of
  landed service pages (``offset=<n>/part-*`` text files, one JSON array each);
* ``start``, ``end``: creation dates, inclusive, ``00:00:00`` to ``23:59:59``;
* ``page_size`` (5000), ``partitions`` (4), ``order`` (``created_date,unique_key``,
  a unique order so pages neither skip nor repeat rows);
* ``token``: sent as the ``X-App-Token`` header, never logged;
* ``attempts`` (5) and ``timeout`` seconds (60): an HTTP error or invalid JSON
  is retried with waits of 1, 2, 4, 8 ... seconds (at most 16); connection
  errors and timeouts fail at once.

Every field is read as text; a JSON number keeps its JSON text.
"""

from __future__ import annotations

import glob
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from caseflow.schemas import RECORD_FIELDS
from caseflow.session import ship_package

SCHEMA_DDL = "page BIGINT, position INT, " + ", ".join(f"{f} STRING" for f in RECORD_FIELDS)


class ServiceError(Exception):
    """The service answered with an error status or with invalid JSON."""


def window_clause(start: str, end: str) -> str:
    return f"created_date between '{start}T00:00:00' and '{end}T23:59:59'"


def _file_page(folder: str, offset: int) -> list:
    if not os.path.isdir(folder):
        raise ServiceError(f"no page folder {folder} on this machine")
    parts = sorted(glob.glob(f"{folder}/offset={offset}/part-*"))
    if not parts:
        return []
    text = "".join(open(p, encoding="utf-8").read() for p in parts).strip()
    try:
        return json.loads(text) if text else []
    except json.JSONDecodeError as error:
        raise ServiceError(f"invalid JSON page at offset {offset}") from error


def fetch_json(url: str, params: dict, token: str | None = None, timeout: float = 60.0,
               attempts: int = 5, sleep=time.sleep) -> list:
    """One service request with retries on error statuses and invalid JSON."""
    if url.startswith("file://"):
        return _file_page(url[len("file://"):], int(params.get("$offset", 0)))
    query = urllib.parse.urlencode(params)
    headers = {"X-App-Token": token} if token else {}
    for attempt in range(1, attempts + 1):
        try:
            request = urllib.request.Request(f"{url}?{query}", headers=headers)
            with urllib.request.urlopen(request, timeout=timeout) as response:
                body = response.read()
            try:
                return json.loads(body)
            except json.JSONDecodeError as error:
                failure = ServiceError("invalid JSON response")
                failure.__cause__ = error
        except urllib.error.HTTPError as error:
            failure = ServiceError(f"HTTP {error.code}")
        if attempt == attempts:
            raise failure
        sleep(min(16.0, max(1.0, 2.0 ** (attempt - 1))))
    return []


def count_in_window(url: str, start: str, end: str, token: str | None = None) -> int | None:
    """How many records the service holds for the window; None if it cannot say."""
    query = {"$select": "count(1)", "$where": window_clause(start, end)}
    try:
        (row,) = fetch_json(url, query, token)
        (number,) = row.values()
        return int(number)
    except (ServiceError, OSError, TypeError, ValueError, AttributeError):
        return None


def as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


class PagedRequestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.start = options["start"]
        self.end = options["end"]
        self.page_size = int(options.get("page_size", 5000))
        self.partition_count = int(options.get("partitions", 4))
        self.order = options.get("order", "created_date,unique_key")
        self.token = options.get("token")
        self.attempts = int(options.get("attempts", 5))
        self.timeout = float(options.get("timeout", 60))

    def partitions(self):
        return [InputPartition(i) for i in range(self.partition_count)]

    def read(self, partition):
        for rows in self.read_pages(partition):
            yield from rows

    def read_pages(self, partition):
        """The rows of each page, a list at a time."""
        page = partition.value
        while True:
            params = {"$limit": self.page_size, "$offset": page * self.page_size, "$order": self.order,
                      "$where": window_clause(self.start, self.end)}
            records = fetch_json(self.url, params, self.token, self.timeout, self.attempts)
            if not records:
                return
            yield [(page, position, *[as_text(record.get(f)) for f in RECORD_FIELDS])
                   for position, record in enumerate(records)]
            page += self.partition_count


class PagedBatchReader(PagedRequestReader):
    """Hands Spark whole pages as Arrow batches, which takes far less time than row by row."""

    def read(self, partition):
        types = [pa.int64(), pa.int32(), *[pa.string()] * len(RECORD_FIELDS)]
        for rows in self.read_pages(partition):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                                             ["page", "position", *RECORD_FIELDS])


class PagedRequestSource(DataSource):
    """``spark.read.format("paged_requests")`` after ``spark.dataSource.register``."""

    @classmethod
    def name(cls):
        return "paged_requests"

    def schema(self):
        return SCHEMA_DDL

    def reader(self, schema):
        return PagedBatchReader(self.options)


def read_paged_requests(spark, url: str, start: str, end: str, **options):
    """Read the window's records from the service as a DataFrame."""
    ship_package(spark)
    spark.dataSource.register(PagedRequestSource)
    reader = spark.read.format("paged_requests").option("url", url).option("start", start).option("end", end)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()
