"""Version histories, incidents and the refetch plan against plain Python."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from caseflow.functions.keys import usable_key
from caseflow.operators import incidents
from caseflow.operators.arrivals import VALUE_FIELDS, cleaned_columns
from caseflow.operators.components import components
from caseflow.operators.incidents import same_incident_groups
from caseflow.operators.rejection import rejected_pages
from caseflow.operators.versions import request_version_history
from caseflow.plans.refetch import refetch_plan
from caseflow.schemas import DIMENSION_MEMBERS_SCHEMA, FACT_SCHEMA, LOAD_RUNS_SCHEMA
from caseflow.sources import tables
from caseflow.sources.json_pages import decode_pages
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_version_history(spark, request, which):
    folder = request.getfixturevalue(which)
    records, pages, runs = (read(spark, folder) for read in (tables.request_records, tables.request_pages, tables.load_runs))
    refused = {tuple(r)[:3] for r in rejected_pages(records, pages).collect()}
    started = {r["run_id"]: r["started_at"] for r in runs.collect()}
    arrived = {}
    for source, rows in (("records", records), ("pages", decode_pages(pages))):
        for r in rows.select("run_id", "page", "position", *cleaned_columns(usable_key(F.col("unique_key")))).collect():
            if r["unique_key"] is not None and (source, r["run_id"], r["page"]) not in refused:
                arrived[r["run_id"], r["page"], r["position"]] = (r["unique_key"], tuple(r[f] for f in VALUE_FIELDS))
    held = {}
    for at, (key, state) in sorted(arrived.items()):
        mine = held.setdefault(key, [])
        if mine and mine[-1][2] == state:
            mine[-1][1] += 1
        else:
            mine.append([started.get(at[0]), 1, state])
    want = [(key, k + 1, at, mine[k + 1][0] if k + 1 < len(mine) else None, k + 1 == len(mine), count, *state)
            for key, mine in held.items() for k, (at, count, state) in enumerate(mine)]
    assert want and (which == "odd" or any(row[1] > 2 for row in want))  # the odd tables hold few arrivals
    assert_same_rows([tuple(r) for r in request_version_history(records, pages, runs).collect()], want)


def reach(nodes, linked) -> dict:
    """Each node's smallest reachable node."""
    label = {}
    for node in sorted(nodes):
        if node not in label:
            label[node], todo = node, [node]
            while todo:
                at = todo.pop()
                for other in nodes:
                    if other not in label and linked(at, other):
                        label[other] = node
                        todo.append(other)
    return label


def test_components(spark):
    draw = random.Random(3)
    order = draw.sample(range(300), 300)
    pairs = [(a, b) for a, b in zip(order, order[1:]) if draw.random() < 0.97]  # long chains in no order
    pairs += [(1000, k) for k in range(1001, 1040)] + [(5000, 5000)]
    links = {frozenset(p) for p in pairs}
    nodes = {n for p in pairs if p[0] != p[1] for n in p}
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame([*pairs, (7, None)], "a long, b long")).collect()}
    assert got == reach(nodes, lambda a, b: frozenset((a, b)) in links)


def metres_apart(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (a[0], a[1], b[0], b[1]))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(half)))


def test_incidents(spark):
    """Requests made up for the test: crowded places in a city, at a pole and on the date line."""
    draw, start = random.Random(4), datetime(2024, 1, 1)
    rows = []
    for k in range(420):
        lat, lon, spread = draw.choice([(40.7, -73.9, 0.01), (89.999, 0.0, 0.0), (10.0, 180.0, 0.005)])
        lat, lon = lat + draw.uniform(-spread, spread), draw.uniform(-180, 180) if not spread else lon + draw.uniform(-spread, spread)
        lon -= 360 if lon > 180 else 0
        rows.append((k, start + timedelta(hours=draw.randrange(1500)), lat, lon, draw.choice([1, 1, 2])))
    rows += [(500 + k, start + timedelta(hours=168 * k), 0.0, 0.0, 1) for k in range(3)]  # a chain of exact limits
    table = [(k, at.isoformat(), None, None, None, lat, lon, None, kind, None, None) for k, at, lat, lon, kind in rows]
    table += [table[0], (900, "N/A", *[None] * 3, 1.0, 1.0, None, 1, None, None), (901, "2024-01-01", *[None] * 3, float("nan"), 1.0, None, 1, None, None),
              (902, "2024-01-01", *[None] * 3, 1.0, float("inf"), None, 1, None, None), (903, "2024-01-01", *[None] * 3, 1.0, 1.0, None, 7, None, None)]
    members = spark.createDataFrame([(1, "complaint_type", "Noise"), (2, "complaint_type", "Leak")], DIMENSION_MEMBERS_SCHEMA)
    by_key = {r[0]: r for r in rows}

    def linked(a, b) -> bool:
        a, b = by_key[a], by_key[b]
        return a[4] == b[4] and abs(a[1] - b[1]) <= timedelta(hours=168) and metres_apart(a[2:4], b[2:4]) <= 300

    incident = reach(by_key, linked)
    groups = {}
    for key, first in incident.items():
        groups.setdefault(first, []).append(by_key[key][1])
    want = [(key, first, len(groups[first]), min(groups[first])) for key, first in incident.items()]
    assert 30 < len(groups) < 400
    assert_same_rows([tuple(r) for r in same_incident_groups(spark.createDataFrame(table, FACT_SCHEMA), members).collect()], want)


def test_refetch_plan(spark, sf001):
    runs = tables.load_runs(spark, sf001).where("run_id <= 53")
    fact = tables.stored_requests(spark, sf001).dropDuplicates(["unique_key"])
    held = [r.asDict() for r in runs.collect()]
    latest, want = max(r["started_at"] for r in held), {}
    for r in fact.where("closed_date is null").selectExpr("left(created_date, 10) as day", "created_date").collect():
        if r["created_date"][10:].endswith("+00:00"):
            want[r["day"]] = want.get(r["day"], 0) + 1
    expected = []
    for day, count in want.items():
        ended = datetime.combine(date.fromisoformat(day) + timedelta(days=1), time())
        starts = [r["started_at"] for r in held if r["window_start"] <= day <= r["window_end"] and r["started_at"] >= ended]
        last = max(starts, default=None)
        expected.append((date.fromisoformat(day), count, len(starts), last, last and (latest - last) / timedelta(days=1)))
    canonical = fact.where(F.col("created_date").endswith("+00:00"))
    assert_same_rows([tuple(r) for r in refetch_plan(canonical, runs).collect()], expected)


def test_empty_tables(spark):
    fact, members = spark.createDataFrame([], FACT_SCHEMA), spark.createDataFrame([], DIMENSION_MEMBERS_SCHEMA)
    assert same_incident_groups(fact, members).collect() == []
    assert refetch_plan(fact, spark.createDataFrame([], LOAD_RUNS_SCHEMA)).collect() == []


def test_only_cubes_on_the_surface_are_compared(spark):
    places = spark.createDataFrame([(40.7, -74.0), (0.0, 0.0), (90.0, 10.0), (-33.9, 180.0)], "latitude double, longitude double")
    cells = incidents._with_cells(places.withColumn("created_us", F.lit(0)), 300.0, 1)
    assert cells.where(incidents._on_surface(300.0)).count() == 4
    steps = spark.range(-1, 2)
    for axis in incidents.AXES:
        cells = cells.crossJoin(steps.select(F.col("id").alias("d" + axis))).withColumn(axis, F.col(axis) + F.col("d" + axis))
    assert cells.count() == 4 * 27
    assert cells.where(incidents._on_surface(300.0)).count() < 4 * 20
