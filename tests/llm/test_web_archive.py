"""Archives read back against their pages; all pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from caseflow.llm.web_archive import index_archive, read_captures, url_key, write_archive

PAGES = [(1, "http://www.example.org/a?b=c", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, "https://example.org/a", "same"),
         (3, "https://other.example.org:80/", "same"), (9, "https://example.org/a", "same"), (4, None, None),
         (5, "http://x.org/\nline", ""), (None, "http://none.org", "same"), (7, "http://long.org/", "word " * 100_000)]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, size string")
    write_archive(pages, f"{scratch}/a", file_records=3)
    index_archive(spark, f"{scratch}/a")
    urls = pages.select(F.regexp_replace("url", "\n", ""))
    got = {r["page_id"]: r for r in read_captures(spark, f"{scratch}/a", urls).collect()}
    refers = {2: 9, 3: 9, 4: 5}
    assert len(got) == len(PAGES)
    for page, url, html in PAGES:
        row = got[page]
        assert row["payload_bytes"] == len((html or "").encode()) and row["payload_digest"] == digest(html)
        assert row["refers_to"] == refers.get(page) and row["record_type"] == ("revisit" if page in refers else "response")
        assert row["html"] == ("" if page in refers else html or "")
    one = spark.createDataFrame([("http://example.org/a",), ("http://absent.org/",)], "url string")
    assert {r["page_id"] for r in read_captures(spark, f"{scratch}/a", one).collect()} == {2, 9}


def test_small_contents_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame(PAGES[1:3], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/b", least_bytes=5)
    index_archive(spark, f"{scratch}/b")
    assert {r["record_type"] for r in read_captures(spark, f"{scratch}/b", pages.select("url")).collect()} == {"response"}


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(pages, f"{scratch}/c")
    index_archive(spark, f"{scratch}/c")
    assert read_captures(spark, f"{scratch}/c", pages.select("url")).collect() == []


def test_keys_reverse_hosts():
    assert url_key("http://user@WWW.Example.org:8080/A?q=1") == "org,example,www)/A?q=1"
    assert url_key("x.org?y") == "org,x)?y"
