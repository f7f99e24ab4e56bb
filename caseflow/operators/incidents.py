"""Requests that report the same incident, by type, place and time.

Two requests are linked when they are near each other in both place and time. Space
is cut into cubes and time into buckets so small that all requests of one type in a
cell are linked for certain: a cell, however many requests it holds, is one node,
and no pairs are made inside it. Cells are then compared with cells nearby, by
their distinct places with the first and last time at each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import dates
from caseflow.operators.components import components
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import request_view
from caseflow.session import materialize
from caseflow.sources import tables

EARTH_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two places along the surface of the sphere."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), F.lit(2)) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1], F.lit(1.0))))


def _with_cells(requests: DataFrame, metres: float, bucket_us: int) -> DataFrame:
    """Add the point in space, its small cube ``small`` and wide cube ``x, y, z``, and the time's ``bucket``.

    Cubes in space have no seam at the poles or the date line. A small one's
    diagonal is just below the limit; a wide one's edge is just above it.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    # a straight line through the sphere is shorter than the way around it
    straight = 2 * EARTH_METRES * math.sin(min(metres / (2 * EARTH_METRES), math.pi / 2))
    small = straight / math.sqrt(3) * 0.999
    cells = {axis: F.floor(p * EARTH_METRES / (metres * 1.001 + 0.001)) for axis, p in zip(AXES, point)}
    return requests.withColumns({**cells, "small": F.array(*[F.floor(p * EARTH_METRES / small) for p in point]),
                                 "bucket": F.floor(F.col("created_us") / bucket_us)})


def _on_surface(metres: float) -> Column:
    """Whether the wide cube ``x, y, z`` touches the sphere; only such cubes hold places."""
    edge, nearest, farthest = metres * 1.001 + 0.001, F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        low, high = F.abs(F.col(axis) * edge), F.abs((F.col(axis) + 1) * edge)
        nearest += F.pow(F.least(low, high), F.lit(2))  # no cube spans zero
        farthest += F.pow(F.greatest(low, high), F.lit(2))
    return (nearest <= (EARTH_METRES + 1) ** 2) & (farthest >= (EARTH_METRES - 1) ** 2)


def same_incident_groups(stored: DataFrame, members: DataFrame, hours: int = 168, metres: float = 300.0,
                         unique: bool = False) -> DataFrame:
    """Every placed and dated request with its incident: all requests it is linked with, directly or through others.

    Requests of the same complaint type are linked when created at most ``hours``
    apart and at most ``metres`` from each other; both must be positive. Returns
    ``unique_key``, ``incident_id`` (the incident's smallest key), ``reports`` (its
    requests) and ``first_created``. Requests without a type, a readable creation
    or finite coordinates are left out.
    """
    if hours <= 0 or metres <= 0:
        raise ValueError("hours and metres must be positive")
    bucket_us = hours * dates.MICROS_PER_HOUR
    placed = F.col("created_us").isNotNull()
    for c in ("latitude", "longitude"):
        placed &= F.abs(c) < float("inf")  # neither null, infinite nor NaN, which is the largest number here
    requests = attach_names(request_view(stored, placed, unique), members, ["complaint_type"]).where("complaint_type is not null")
    requests = _with_cells(requests.select("unique_key", "complaint_type", "latitude", "longitude", "created_us"), metres, bucket_us)

    cell = ["complaint_type", "bucket", "small"]
    nodes = requests.groupBy(*cell).agg(F.min("unique_key").alias("node"), F.count(F.lit(1)).alias("requests"),
                                        F.min("created_us").alias("first_us"))
    nodes = materialize(nodes)
    places = materialize(requests.groupBy(*cell, *AXES, "latitude", "longitude")
                         .agg(F.min("created_us").alias("first"), F.max("created_us").alias("last"))
                         .join(nodes.select(*cell, "node"), cell).drop("small"))

    steps = F.array(*[F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip((*AXES, "t"), (i, j, k, t))])
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1) for t in (0, 1)])
    near = (places.withColumn("step", F.explode(steps))
            .withColumns({**{a: F.col(a) + F.col(f"step.d{a}") for a in AXES}, "bucket": F.col("bucket") + F.col("step.dt")})
            .select("complaint_type", "bucket", *AXES, "step.dt", F.col("node").alias("a"), F.col("last").alias("a_last"),
                    F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
            .where(_on_surface(metres)))
    # within a bucket any two times are near enough, and each pair of cells is compared once
    in_time = F.when(F.col("dt") == 0, F.col("a") < F.col("node")).otherwise(F.col("first") - F.col("a_last") <= bucket_us)
    links = (near.join(places, ["complaint_type", "bucket", *AXES])
             .where(in_time & (great_circle(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude")) <= metres))
             .select("a", F.col("node").alias("b")).distinct())

    found = components(links)
    grouped = nodes.join(found, "node", "left").withColumn("incident_id", F.coalesce("component", "node"))
    incidents = grouped.groupBy("incident_id").agg(F.sum("requests").alias("reports"), F.min("first_us").alias("first_us"))
    return (requests.select("unique_key", *cell).join(grouped.select(*cell, "incident_id"), cell).join(incidents, "incident_id")
            .select("unique_key", "incident_id", "reports", dates.micros_to_timestamp(F.col("first_us")).alias("first_created")))


def same_incident_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return same_incident_groups(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
