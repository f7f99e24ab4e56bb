"""Dimension-name lookups.

Dimension tables are small (one row per distinct name), so joins against them
are left to Spark's size-based planning: the scan statistics of a dimension are
far below ``spark.sql.autoBroadcastJoinThreshold`` and the join is broadcast,
while a dimension that has grown past the threshold falls back to a shuffle
join, and adaptive execution re-plans from the actual sizes at runtime. No
explicit broadcast hint is given, because a hint would bypass that size check.

Reports aggregate by id first and attach names to the aggregated rows, so the
large side of a report never joins at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.schemas import DIMENSION_ID_COLUMNS


def members_of(members: DataFrame, dimension: str) -> DataFrame:
    """``(id, name)`` of one dimension, one row per id (copies collapse)."""
    return (members.where(F.col("dimension") == F.lit(dimension))
            .select("id", "name")
            .dropDuplicates(["id"]))


def attach_names(df: DataFrame, members: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add a name column per dimension from its ``<dimension>_id`` column.

    A null id, or an id with no member, gives a null name. The id columns are
    kept so callers can drop or keep them.
    """
    out = df
    for dim in dimensions:
        id_col = DIMENSION_ID_COLUMNS[dim]
        names = members_of(members, dim).withColumnsRenamed({"id": f"__{dim}_member", "name": dim})
        out = out.join(names, out[id_col] == names[f"__{dim}_member"], "left").drop(f"__{dim}_member")
    return out
