"""Request key casting.

A record's key arrives as text. It is usable when, stripped of white space, it is
an optional sign followed by ASCII digits that fit a signed 64-bit integer.
Leading zeros are allowed. Anything else (null, empty, ``N/A``, ``12.0``,
``1_000``, out of range) gives null and the record is skipped by the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.text import strip_white_space

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def usable_key(col: Column) -> Column:
    """BIGINT key, or null when the text is not a usable key."""
    stripped = strip_white_space(col)
    return F.when(stripped.rlike(INTEGER_TEXT), stripped.try_cast("bigint"))
