"""Text helpers shared by the casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII space and controls, the
# Unicode space separators and the four information separators.
WHITE_SPACE = r"[\s\p{Z}\x1c-\x1f\x85]"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(col, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def blank_to_null(col: Column) -> Column:
    """The empty string becomes null; anything else is kept."""
    return F.when(col != F.lit(""), col)
