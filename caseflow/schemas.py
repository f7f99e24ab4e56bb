"""Explicit schemas and column lists of the warehouse and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The four name dimensions, in the order the warehouse lists them.
DIMENSIONS = ["agency", "complaint_type", "descriptor", "borough"]

# Fact column holding each dimension's id.
DIMENSION_ID_COLUMNS = {name: f"{name}_id" for name in DIMENSIONS}

# The eleven fields a source record carries, all read as text.
RECORD_FIELDS = [
    "unique_key", "created_date", "closed_date", "resolution_description", "incident_zip",
    "latitude", "longitude", "agency", "complaint_type", "descriptor", "borough",
]

# Arrival order of a fetched record: run, page within the run, place in the page.
ARRIVAL = ["run_id", "page", "position"]

RECORD_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

REQUEST_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + list(RECORD_TEXT_SCHEMA.fields)
)

REQUEST_PAGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DIMENSION_MEMBERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("name", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("closed_date", T.StringType()),
    T.StructField("resolution_description", T.StringType()),
    T.StructField("incident_zip", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("complaint_type_id", T.LongType()),
    T.StructField("descriptor_id", T.LongType()),
    T.StructField("borough_id", T.LongType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
])
