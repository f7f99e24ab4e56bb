"""The paged service source: paging over landed pages, retries, counts.

All pages here are made up for the test and served from files; no network or
port is used. Retries are checked with a stand-in for ``urlopen``.
"""

from __future__ import annotations

import io
import json
import os
import urllib.error
from types import SimpleNamespace

import pytest

from caseflow.session import checkpoint_root
from caseflow.sources import paged_api


def land_service_pages(folder, records, page_size):
    for offset in range(0, len(records), page_size):
        os.makedirs(os.path.join(folder, f"offset={offset}"))
        with open(os.path.join(folder, f"offset={offset}", "part-00000.txt"), "w", encoding="utf-8") as out:
            out.write(json.dumps(records[offset:offset + page_size]))


def made_up_records(n):
    records = []
    for i in range(n):
        record = {"unique_key": str(1000 + i), "created_date": f"2024-01-0{1 + i % 9}T10:00:00.000",
                  "agency": "A" if i % 3 else "B", "latitude": 40.5 if i % 5 == 0 else "40.7", "status": "x"}
        if i % 4 == 0:
            record["closed_date"] = "2024-01-10T00:00:00"
        records.append(record)
    return records


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_pages_are_read_once_each(spark, scratch, partitions):
    records = made_up_records(23)
    land_service_pages(scratch, records, page_size=5)
    df = paged_api.read_paged_requests(spark, "file://" + scratch, "2024-01-01", "2024-01-31",
                                       page_size=5, partitions=partitions)
    rows = sorted(tuple(r) for r in df.select("page", "position", "unique_key", "latitude", "closed_date").collect())
    expected = sorted((i // 5, i % 5, r["unique_key"], str(r["latitude"]) if not isinstance(r["latitude"], str)
                       else r["latitude"], r.get("closed_date")) for i, r in enumerate(records))
    assert rows == expected


def test_empty_window_gives_no_rows(spark, scratch):
    df = paged_api.read_paged_requests(spark, "file://" + scratch, "2024-01-01", "2024-01-02", page_size=5)
    assert df.count() == 0


class FakeResponse(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_retries_then_succeeds(monkeypatch):
    calls, waits = [], []

    def fake_urlopen(request, timeout):
        calls.append(request.full_url)
        if len(calls) <= 4:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
        return FakeResponse(b'[{"unique_key": "1"}]')

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", fake_urlopen)
    rows = paged_api.fetch_json("https://service.invalid/api", {"$limit": 1}, sleep=waits.append)
    assert rows == [{"unique_key": "1"}]
    assert waits == [1.0, 2.0, 4.0, 8.0]


def test_gives_up_after_five_attempts(monkeypatch):
    def fake_urlopen(request, timeout):
        return FakeResponse(b"not json")

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(paged_api.ServiceError):
        paged_api.fetch_json("https://service.invalid/api", {}, sleep=lambda s: None)


def test_failed_count_is_unknown(monkeypatch):
    def fake_urlopen(request, timeout):
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(paged_api.urllib.request, "urlopen", fake_urlopen)
    assert paged_api.count_in_window("https://service.invalid/api", "2024-01-01", "2024-01-02") is None


def test_count_answer(monkeypatch):
    monkeypatch.setattr(paged_api.urllib.request, "urlopen",
                        lambda request, timeout: FakeResponse(b'[{"count_1": "10"}]'))
    assert paged_api.count_in_window("https://service.invalid/api", "2024-01-01", "2024-01-02") == 10


def test_missing_page_folder_is_an_error(tmp_path):
    with pytest.raises(paged_api.ServiceError, match="no page folder"):
        paged_api.fetch_json(f"file://{tmp_path}/absent", {"$offset": 0})
    assert paged_api.fetch_json(f"file://{tmp_path}", {"$offset": 0}) == []


def test_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_pages_reach_spark_as_whole_batches(tmp_path):
    for number in range(3):
        folder = tmp_path / f"offset={2 * number}"
        folder.mkdir()
        (folder / "part-0.txt").write_text('[{"unique_key": 1, "latitude": 40.10}, {"unique_key": "2"}]')
    source = paged_api.PagedRequestSource({"url": f"file://{tmp_path}", "start": "2025-01-01", "end": "2025-01-02", "page_size": "2",
                                           "partitions": "1"})
    reader = source.reader(None)
    batches = list(reader.read(reader.partitions()[0]))
    assert [batch.num_rows for batch in batches] == [2, 2, 2]
    assert batches[1].select(["page", "position", "unique_key", "borough"]).to_pylist() == [
        {"page": 1, "position": 0, "unique_key": "1", "borough": None}, {"page": 1, "position": 1, "unique_key": "2", "borough": None}]
