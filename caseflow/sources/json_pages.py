"""Decoding landed JSON pages into record rows.

A landed page is a JSON array of flat objects. It is parsed with an explicit
schema (the eleven record fields as text; every other field is dropped), so no
schema inference pass runs over the data. A JSON number in a text field keeps
its JSON text. The array is exploded with its positions, so each record keeps
its 0-based place, which with ``(run_id, page)`` is its arrival order.

Malformed input fails the job (``FAILFAST``) rather than silently giving no
rows. The body is parsed as the value of a field, because the JSON reader would
otherwise accept a lone object and ignore what follows the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.schemas import RECORD_FIELDS, RECORD_TEXT_SCHEMA
from caseflow.sources import tables

PAGE_SCHEMA = T.StructType([T.StructField("records", T.ArrayType(RECORD_TEXT_SCHEMA))])
# A bare number after a field name; it gets quotes, so that it is read as written (40.10, not 40.1).
FIELD_NUMBER = r'("(?:[^"\\]|\\.)*+"\s*:\s*)(-?[0-9][0-9.eE+-]*+)(?=\s*[,}])'


def parse_body(body: Column) -> Column:
    """The page's records. Anything but one JSON array fails; a number keeps its text."""
    quoted = F.regexp_replace(body, FIELD_NUMBER, '$1"$2"')
    return F.from_json(F.concat(F.lit('{"records":'), quoted, F.lit("}")), PAGE_SCHEMA, {"mode": "FAILFAST"})["records"]


def decode_pages(pages: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """One row per record of each distinct page ``(run_id, page)``.

    ``'[]'`` gives no rows. Output: ``run_id, page, position, landed_at`` and
    the eleven text fields.
    """
    distinct = pages if keep_duplicates else pages.dropDuplicates(["run_id", "page"])
    parsed = distinct.select("run_id", "page", "landed_at", parse_body(F.col("body")).alias("records"))
    not_object = F.raise_error(F.concat(F.lit("page holds an element that is not an object: run "), F.col("run_id").cast("string"),
                                        F.lit(" page "), F.col("page").cast("string"))).cast("boolean")
    # the outer form, because Spark otherwise parses each page again to see whether it holds records
    return (parsed
            .select("run_id", "page", "landed_at", F.posexplode_outer("records").alias("position", "record"))
            .where(F.when(F.col("position").isNull(), False).when(F.col("record").isNull(), not_object).otherwise(True))
            .select("run_id", "page", F.col("position").cast("int").alias("position"), "landed_at",
                    *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS]))


def page_sizes(pages: DataFrame) -> DataFrame:
    """``run_id, page, records`` per distinct page, ``'[]'`` pages included."""
    distinct = pages.dropDuplicates(["run_id", "page"])
    return distinct.select("run_id", "page", F.size(parse_body(F.col("body"))).cast("bigint").alias("records"))


def json_page_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_pages(tables.request_pages(spark, folder))
