"""From the service to the reports, against a stand-in that answers requests as the service does.

All records are made up for the test. The stand-in honours window, order, limit and
offset, so records are only right if each request carries them. It takes the place of
``urlopen``, hence pages are read in this process and no port is used.
"""

from __future__ import annotations

import io
import json
import os
import re
import urllib.error
import urllib.parse
from datetime import date

import pytest

from caseflow.__main__ import main
from caseflow.plans import fetch
from caseflow.schemas import DIMENSION_MEMBERS_SCHEMA, DIMENSIONS, FACT_SCHEMA, REQUEST_RECORDS_SCHEMA
from caseflow.sources import paged_api, tables
from tests.compare import assert_same_rows

URL = "https://service.invalid/requests"


def made_up_requests() -> list[dict]:
    found = []
    for k in range(47):
        day = 1 + (k * 7) % 20
        found.append({"unique_key": str(1000 + (k * 31) % 47), "created_date": f"2024-03-{day:02}T{k % 24:02}:00:00",
                      "closed_date": f"2024-04-{day:02}T00:00:00" if k % 3 else None, "latitude": "40.5", "longitude": -73.5,
                      "agency": f"agency {k % 4}", "complaint_type": f"type {(k * k) % 7}", "borough": None if k % 5 == 0 else f"borough {k % 2}"})
    return found


class Service:
    """Answers the requests of the paged source over ``records``; each first request for a page fails."""

    def __init__(self, records: list[dict], counts: bool = True):
        self.records, self.counts, self.tokens, self.failed = records, counts, set(), set()

    def urlopen(self, request, timeout):
        asked = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query))
        self.tokens.add(request.get_header("X-app-token"))
        start, end = re.fullmatch(r"created_date between '(.*)' and '(.*)'", asked["$where"]).groups()
        rows = [r for r in self.records if start <= r["created_date"] <= end]
        if "$select" in asked:
            answer = [{"count_1": str(len(rows))}] if self.counts else []
        else:
            if request.full_url not in self.failed:
                self.failed.add(request.full_url)
                raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
            rows.sort(key=lambda r: [r[field] for field in asked["$order"].split(",")])
            first = int(asked["$offset"])
            answer = rows[first:first + int(asked["$limit"])]
        return io.BytesIO(json.dumps(answer).encode())


@pytest.fixture
def serve(monkeypatch):
    def start(service: Service) -> Service:
        def read_here(spark, url, start, end, **options):
            reader = paged_api.PagedRequestReader({"url": url, "start": start, "end": end, **options})
            return spark.createDataFrame([row for part in reader.partitions() for row in reader.read(part)], paged_api.SCHEMA_DDL)

        monkeypatch.setattr(paged_api.urllib.request, "urlopen", service.urlopen)
        monkeypatch.setattr(paged_api.fetch_json, "__defaults__", (*paged_api.fetch_json.__defaults__[:-1], lambda seconds: None))
        monkeypatch.setattr(fetch, "read_paged_requests", read_here)
        return service
    return start


def test_fetch_command(spark, scratch, serve, capsys):
    service, target = serve(Service(made_up_requests())), f"{scratch}/loaded"
    main(["fetch", URL, target, "--start", "2024-03-05", "--end", "2024-03-12", "--page-size", "4", "--token", "made-up"], spark)

    served = sorted((r for r in service.records if "2024-03-05" <= r["created_date"][:10] <= "2024-03-12"),
                    key=lambda r: (r["created_date"], r["unique_key"]))
    assert len(served) > 12 and service.tokens == {"made-up"}
    assert f"{len(served)} of {len(served)} records created from 2024-03-05 to 2024-03-12" in capsys.readouterr().out
    ids = {name: {} for name in DIMENSIONS}
    for record in served:
        for name in DIMENSIONS:
            if record.get(name) is not None:
                ids[name].setdefault(record[name], len(ids[name]) + 1)
    members = tables.dimension_members(spark, target).select("dimension", "name", "id").collect()
    assert_same_rows([tuple(r) for r in members], [(d, name, k) for d, names in ids.items() for name, k in names.items()])
    want = [(int(r["unique_key"]), r["created_date"] + "+00:00", r["closed_date"] and r["closed_date"] + "+00:00", None, None, 40.5, -73.5,
             *[ids[name].get(r.get(name)) for name in DIMENSIONS]) for r in served]
    assert_same_rows([tuple(r) for r in tables.stored_requests(spark, target).collect()], want)
    written = os.listdir(f"{target}/reports")
    assert len([name for name in written if name.endswith(".csv")]) == 4 and "daily_trend" in written


def test_unknown_count_and_windows(spark, scratch, serve, monkeypatch):
    monkeypatch.setattr(fetch, "load_and_report", lambda records, target: records)
    serve(Service(made_up_requests(), counts=False))
    records, fetched = fetch.fetch_load_report(spark, URL, scratch, end="2024-03-12")
    assert fetched == ("2024-03-05", "2024-03-12", records.count(), None) and fetched.records > 12
    assert fetch.default_window(date(2024, 3, 3)) == ("2024-02-25", "2024-03-03")
