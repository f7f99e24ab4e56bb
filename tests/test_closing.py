"""Closing-time reports against plain Python over the same requests."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from caseflow.plans import closing
from caseflow.plans.requests import request_view
from caseflow.schemas import DIMENSION_MEMBERS_SCHEMA, FACT_SCHEMA
from caseflow.sources import tables
from tests.compare import assert_same_rows

HOUR = 3_600_000_000


def day(micros: int) -> date:
    return (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)).date()


def made_up_tables(spark):
    """Requests made up for the test: ties, open ones, a negative duration, unreadable dates and a copy."""
    rows = []
    for k in range(60):
        created = datetime(2024, 1, 1) + timedelta(hours=37 * k)
        closed = None if k % 5 == 0 else (created + timedelta(hours=[2, 24, 24, 400, 1000, -3][k % 6])).isoformat()
        rows.append((k, created.isoformat(), closed, None, None, None, None, [1, 2, None, 9][k % 4], 1 + k % 2, None, None))
    rows += [rows[3], (100, "N/A", None, *[None] * 4, 1, 1, None, None), (101, "2024-01-02", "unknown", *[None] * 4, 1, 1, None, None)]
    members = [(1, "agency", "A"), (2, "agency", "B"), (1, "complaint_type", "Noise"), (2, "complaint_type", "Leak")]
    return spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame(members, DIMENSION_MEMBERS_SCHEMA)


@pytest.fixture(params=["made up", "sf0.01", "odd"])
def warehouse(request, spark, sf001, odd):
    if request.param == "made up":
        return made_up_tables(spark)
    folder = sf001 if request.param == "sf0.01" else odd
    return tables.stored_requests(spark, folder), tables.dimension_members(spark, folder)


def plain(stored, members):
    """Usable requests as (agency, type, created, closed or None), and the latest creation."""
    names = {(r["dimension"], r["id"]): r["name"] for r in members.collect()}
    rows = request_view(stored).select("agency_id", "complaint_type_id", "created_us", "closed_us", "is_closed").collect()
    latest = max(r["created_us"] for r in rows if r["created_us"] is not None)
    used = [r for r in rows if r["created_us"] is not None
            and (not r["is_closed"] or (r["closed_us"] is not None and r["closed_us"] >= r["created_us"]))]
    return [(names.get(("agency", r["agency_id"])), names.get(("complaint_type", r["complaint_type_id"])),
             r["created_us"], r["closed_us"]) for r in used], latest


def test_backlog(warehouse):
    requests, _ = plain(*warehouse)
    events = defaultdict(lambda: [0, 0])
    for agency, _, created, closed in requests:
        events[agency, day(created)][0] += 1
        if closed is not None:
            events[agency, day(closed)][1] += 1
    want, left = [], defaultdict(int)
    for (agency, when), (opened, shut) in sorted(events.items(), key=lambda e: e[0][1]):
        left[agency] += opened - shut
        want.append((agency, when, opened, shut, left[agency]))
    assert_same_rows([tuple(r) for r in closing.agency_backlog_history(*warehouse).collect()], want)


def test_curve(warehouse):
    requests, latest = plain(*warehouse)
    by_type = defaultdict(list)
    for _, kind, created, closed in requests:
        if kind is not None:
            by_type[kind].append(((latest if closed is None else closed) - created, closed is not None))
    want = []
    for kind, seen in by_type.items():
        share, median, after = 1.0, None, {24: 1.0, 168: 1.0, 720: 1.0}
        for us in sorted({us for us, ended in seen if ended}):
            share *= 1 - sum(ended and u == us for u, ended in seen) / sum(u >= us for u, _ in seen)
            after = {h: share if us <= h * HOUR else old for h, old in after.items()}
            if median is None and share <= 0.5 + 1e-9:
                median = us / HOUR
        want.append((kind, len(seen), sum(ended for _, ended in seen), *after.values(), median))
    assert_same_rows([tuple(r) for r in closing.time_to_close_curve(*warehouse).collect()], want)


def test_targets(warehouse):
    def quarter(when: date, later: int = 0) -> date:
        number = when.year * 4 + (when.month - 1) // 3 + later
        return date(number // 4, number % 4 * 3 + 1, 1)

    requests, latest = plain(*warehouse)
    past, made = defaultdict(list), defaultdict(list)
    for _, kind, created, closed in requests:
        if kind is not None:
            made[kind, quarter(day(created))].append((created, closed))
            if closed is not None:
                past[kind, quarter(day(closed), 1)].append(closed - created)
    want = []
    for key, took in past.items():
        target = min(t for t in took if sum(u <= t for u in took) * 100 >= 90 * len(took))
        measured = [closed - created for created, closed in made[key] if closed is not None]
        late = sum(t > target for t in measured)
        want.append((*key, len(took), target / HOUR, len(measured), late, 100 * late / len(measured) if measured else None,
                     sum(closed is None and latest - created > target for created, closed in made[key])))
    assert_same_rows([tuple(r) for r in closing.type_sla_targets(*warehouse).collect()], want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], FACT_SCHEMA), spark.createDataFrame([], DIMENSION_MEMBERS_SCHEMA)
    for report in (closing.agency_backlog_history, closing.time_to_close_curve, closing.type_sla_targets):
        assert report(*none).collect() == []
