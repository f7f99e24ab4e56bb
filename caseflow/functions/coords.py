"""Coordinate text casting.

Null or empty text gives null. Other text is read without the white space around
it: a decimal number (optional sign, digits, optional fraction and exponent) gives
that double, ``nan`` null, and ``inf`` with an optional sign that infinity, both in
any case. Anything else cannot be read; a record holding it is fatal for the
warehouse, which then refuses the whole page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.text import strip_white_space

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITE_TEXT = r"^(?i)[+-]?inf$"
NAN_TEXT = r"^(?i)nan$"


def coordinate(col: Column) -> Column:
    """DOUBLE of a coordinate text, null when empty, ``nan`` or unreadable."""
    stripped = strip_white_space(col)
    return F.when(stripped.rlike(DECIMAL_TEXT) | stripped.rlike(INFINITE_TEXT), stripped.cast("double"))


def coordinate_readable(col: Column) -> Column:
    """False when the text is non-empty and no number in the sense above."""
    stripped = strip_white_space(col)
    return (col.isNull() | (col == "") | stripped.rlike(DECIMAL_TEXT) | stripped.rlike(INFINITE_TEXT)
            | stripped.rlike(NAN_TEXT))
