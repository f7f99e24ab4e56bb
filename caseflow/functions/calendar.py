"""Calendar fields of UTC creation times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first (Spark's dayofweek numbering, 1 = Sunday).
WEEKDAY_NAMES_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# The order the weekday report lists days in, Monday first.
WEEKDAY_NAMES_FROM_MONDAY = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_number_from_sunday(ts: Column) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return F.dayofweek(ts) - 1


def weekday_number_from_monday(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(ts) + 1


def weekday_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_FROM_SUNDAY]), F.dayofweek(ts))


def month_start(day: Column) -> Column:
    """First day of the day's month."""
    return F.trunc(day, "month")
