"""Date text handling.

Three views of a date column are needed:

* ``normalize_timestamp``: the warehouse's stored form. Text of exactly
  ``YYYY-MM-DDThh:mm:ss[.f{1,6}]`` that is a valid date and time becomes
  ``YYYY-MM-DDThh:mm:ss+00:00`` (or ``.ffffff+00:00`` when the fraction is not
  zero). The wall-clock reading is kept. Other text is returned unchanged;
  empty text becomes null.
* ``readable_timestamp``: the instant a report measures with, as
  ``TIMESTAMP_NTZ`` in UTC. Accepts ``YYYY-MM-DD``, optionally then ``T`` or a
  space and ``hh:mm[:ss[.fraction]]``, optionally then ``Z`` or ``+hh:mm`` /
  ``-hh:mm``. An offset is converted to UTC; otherwise the text is taken as
  wall-clock UTC. Anything else is null ("unreadable").
* ``written_date``: the calendar date written in the first ten characters, with
  no offset shift, used by the daily and monthly series.

Instants are carried as UTC epoch microseconds (BIGINT), so durations are exact
integer differences and no session time zone or daylight-saving rule can move a
value; ``micros_to_timestamp`` gives the TIMESTAMP_NTZ form for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.text import blank_to_null

STORED_FORM = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?\z"

READABLE_FORM = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

CANONICAL_FORM = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{6})?\+00:00\z"
)

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

EPOCH = "1970-01-01 00:00:00"


def _group(col: Column, pattern: str, index: int) -> Column:
    return F.regexp_extract(col, pattern, index)


def normalize_timestamp(col: Column) -> Column:
    """Rewrite date text into the warehouse's stored form (see module doc)."""
    date_part = _group(col, STORED_FORM, 1)
    time_part = _group(col, STORED_FORM, 2)
    fraction = _group(col, STORED_FORM, 3)
    valid = F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz").isNotNull()
    suffix = F.when(fraction.rlike("[1-9]"), F.concat(F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(F.lit(""))
    canonical = F.concat(date_part, F.lit("T"), time_part, suffix, F.lit("+00:00"))
    return (F.when(blank_to_null(col).isNull(), F.lit(None).cast("string"))
            .when(col.rlike(STORED_FORM) & valid, canonical)
            .otherwise(col))


WITH_SECONDS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _micros_by_parts(col: Column) -> Column:
    """Epoch microseconds from the regex groups (forms without seconds)."""
    date_part = _group(col, READABLE_FORM, 1)
    hour = _group(col, READABLE_FORM, 2)
    minute = _group(col, READABLE_FORM, 3)
    zone = _group(col, READABLE_FORM, 6)

    def or_zero(part: Column) -> Column:
        return F.when(part == "", F.lit("00")).otherwise(part)

    text = F.concat(date_part, F.lit(" "), or_zero(hour), F.lit(":"), or_zero(minute), F.lit(":00"))
    wall_clock = text.try_cast("timestamp_ntz")
    offset_minutes = F.when(
        zone.rlike("^[+-]"),
        (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
        * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    seconds = (wall_clock - F.lit(EPOCH).cast("timestamp_ntz")).cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint") - offset_minutes.cast("bigint") * F.lit(60_000_000)


def readable_micros(col: Column) -> Column:
    """UTC epoch microseconds (BIGINT) of readable date text, else null.

    Text with seconds (nearly all of it) goes through Spark's own timestamp
    cast, with ``Z`` appended when no zone is written so the session zone never
    applies; ``unix_micros`` of the result is zone-free. The rarer forms without
    seconds are assembled from their parts. A regex guard first restricts both
    to the accepted grammar, since the cast alone accepts more.
    """
    with_zone = F.when(col.rlike(ZONE_SUFFIX), col).otherwise(F.concat(col, F.lit("Z")))
    return (F.when(col.rlike(WITH_SECONDS), F.unix_micros(with_zone.try_cast("timestamp")))
            .when(col.rlike(READABLE_FORM), _micros_by_parts(col)))


def micros_to_timestamp(micros: Column) -> Column:
    """TIMESTAMP_NTZ (UTC wall clock) of epoch microseconds."""
    seconds = (micros.cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def readable_timestamp(col: Column) -> Column:
    """UTC TIMESTAMP_NTZ of readable date text, else null (see module doc)."""
    return micros_to_timestamp(readable_micros(col))


def utc_date(micros: Column) -> Column:
    """Calendar date (UTC) of epoch microseconds."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(micros: Column) -> Column:
    """Hour of day 0-23 (UTC) of epoch microseconds."""
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def is_canonical(col: Column) -> Column:
    """True when stored text is exactly in the warehouse's form and valid."""
    local = F.concat(F.substring(col, 1, 10), F.lit(" "), F.substring(col, 12, 8))
    return col.rlike(CANONICAL_FORM) & local.try_cast("timestamp_ntz").isNotNull()


def written_date(col: Column) -> Column:
    """DATE written in the first ten characters, or null if they are no date."""
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(DATE_TEXT), head.try_cast("date"))


def year_month(col: Column) -> Column:
    """``YYYY-MM`` of the written date, null when the first ten are no date."""
    return F.when(written_date(col).isNotNull(), F.substring(col, 1, 7))


def micros_to_hours(micros: Column) -> Column:
    """Hours as a double from a microsecond count."""
    return micros.cast("double") / F.lit(float(MICROS_PER_HOUR))
