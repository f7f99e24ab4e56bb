"""Two-place rounding in the two rules the reports use.

The value is scaled by 100 before rounding so that the decision is taken on the
double itself, as the SQL and pandas rounding of the original reports do, not on
its shortest decimal text. ``+ 0.0`` turns a negative zero into zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round halves away from zero (SQL ``ROUND``)."""
    scale = float(10 ** places)
    return F.round(col * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def round_half_even(col: Column, places: int = 2) -> Column:
    """Round halves to even (pandas ``round``)."""
    scale = float(10 ** places)
    return F.bround(col * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)
