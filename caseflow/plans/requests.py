"""The stored-request view every report starts from.

``stored_requests`` may hold a row more than once, always as a full copy, so one
row per ``unique_key`` is kept. Deduplication runs as an aggregate on the key
(partial aggregation first, then one shuffle on the key); since it sits after
the derived columns, Catalyst prunes every column a report does not use before
that shuffle, so a report shuffles only the few narrow values it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions import dates


def request_view(stored: DataFrame, where: Column | None = None, unique: bool = False) -> DataFrame:
    """One row per request with typed times and calendar fields.

    ``where`` keeps only some requests. Copies are alike, so it is applied before
    they are dropped and fewer rows are shuffled; it may use the columns below
    but for ``year_month``, which is derived last.

    ``unique`` declares that ``stored`` already holds one row per key (as a
    snapshot written by the load does; the load checks it before writing), so
    the deduplicating shuffle is skipped.

    Adds ``created_us`` and ``closed_us`` (UTC epoch microseconds, null when
    unreadable), ``is_closed`` (closed text present, readable or not),
    ``resolution_us`` (exact signed microseconds, null unless both readable),
    ``request_date`` and ``year_month`` (written date, no offset shift).
    """
    view = (stored
            .withColumns({
                "created_us": dates.readable_micros(F.col("created_date")),
                "closed_us": dates.readable_micros(F.col("closed_date")),
                "is_closed": F.col("closed_date").isNotNull(),
                "request_date": dates.written_date(F.col("created_date")),
            })
            .withColumn("resolution_us", F.col("closed_us") - F.col("created_us")))
    if where is not None:
        view = view.where(where)
    if not unique:
        view = view.dropDuplicates(["unique_key"])
    return view.withColumn("year_month", F.date_format("request_date", "yyyy-MM"))


def hours(col: str) -> Column:
    """Hours as a double from a microsecond column."""
    return dates.micros_to_hours(F.col(col))


def mean_hours(sum_us: str, measured: str) -> Column:
    """Mean hours from an exact microsecond sum and its count; null when none."""
    return F.when(F.col(measured) > 0,
                  F.col(sum_us).cast("double") / F.col(measured) / F.lit(float(dates.MICROS_PER_HOUR)))


def duration_sums(column: str = "resolution_us") -> list[Column]:
    """Aggregates that carry an exact, re-aggregatable duration mean."""
    return [
        F.sum(F.col(column).cast("decimal(38,0)")).alias("sum_us"),
        F.count(column).alias("measured"),
    ]
