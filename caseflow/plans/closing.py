"""How long requests take to close, and how many are open, with the open ones counted in.

All reports here rest on counts per exact duration or date: combinable sums over
the requests, after which only distinct durations or dates are left for windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import dates
from caseflow.operators.lookup import attach_names
from caseflow.plans.requests import request_view
from caseflow.sources import tables

HOUR = dates.MICROS_PER_HOUR


def _latest_creation(stored: DataFrame) -> DataFrame:
    """One row: the latest readable creation time, ``latest_us``."""
    return stored.agg(F.max(dates.readable_micros(F.col("created_date"))).alias("latest_us"))


def _hours(micros: Column) -> Column:
    return dates.micros_to_hours(micros)


def _with_running(df: DataFrame, keys: list[str], order: str, sums: dict[str, str], block: int) -> DataFrame:
    """Running sums over ``order`` within ``keys``, including each row, for one row per key and order.

    A key may hold a large share of the rows, so its order is cut into blocks of
    ``block``: blocks are summed first, and each then counts on from those before it.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    totals = blocked.groupBy(*keys, "_block").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_block").alias("_part"),
                           *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in sums])
    same = F.col("_block") == F.col("_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (blocked.withColumns({name: F.sum(c).over(within) for c, name in sums.items()})
            .join(totals, same).withColumns({name: F.col(name) + F.col(f"_{c}") for c, name in sums.items()})
            .select(*df.columns, *sums.values()))


def agency_backlog_history(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Per agency and date on which it opened or closed a request: both counts, and how many were open at its end.

    Each request adds one on the date it was created and takes one away on the
    date it closed; the running sum is the backlog. Requests without a readable
    creation, with an unreadable closing or closed before their creation are left
    out. Requests without a named agency form a group of their own.
    """
    taken = F.col("created_us").isNotNull() & (~F.col("is_closed") | (F.col("resolution_us") >= 0))
    opened = F.struct(dates.utc_date(F.col("created_us")).alias("request_date"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = F.struct(dates.utc_date(F.col("closed_us")).alias("request_date"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))
    events = (request_view(stored, taken, unique).select("agency_id", F.explode(F.array(opened, closed)).alias("event"))
              .select("agency_id", "event.*").where("request_date is not null")
              .groupBy("agency_id", "request_date").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    daily = (attach_names(events, members, ["agency"]).groupBy("agency", "request_date")
             .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))
    so_far = Window.partitionBy("agency").orderBy("request_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def time_to_close_curve(stored: DataFrame, members: DataFrame, unique: bool = False) -> DataFrame:
    """Per complaint type, the share of requests still open after 1, 7 and 30 days and the median hours to close.

    A mean over closed requests leaves out those that take longest. This is the
    product-limit (Kaplan-Meier) estimate: at every duration at which requests
    closed, the share still open falls by closed / at risk, where requests open
    today are at risk for as long as they have been seen. Open ones are taken as
    last seen at the latest creation time in the table.
    """
    latest = _latest_creation(stored)
    taken = F.col("created_us").isNotNull() & (~F.col("is_closed") | (F.col("resolution_us") >= 0))
    seen = (request_view(stored, taken, unique).crossJoin(F.broadcast(latest))  # one row
            .select("complaint_type_id", F.coalesce("resolution_us", F.col("latest_us") - F.col("created_us")).alias("us"),
                    F.col("is_closed").cast("long").alias("ended"))
            .groupBy("complaint_type_id", "us").agg(F.count(F.lit(1)).alias("requests"), F.sum("ended").alias("closed")))
    seen = (attach_names(seen, members, ["complaint_type"]).where("complaint_type is not null")
            .groupBy("complaint_type", "us").agg(F.sum("requests").alias("requests"), F.sum("closed").alias("closed")))
    totals = seen.groupBy("complaint_type").agg(F.sum("requests").alias("all_requests"), F.sum("closed").alias("all_closed"))
    ranked = _with_running(seen, ["complaint_type"], "us", {"requests": "left"}, 24 * HOUR).join(totals, "complaint_type")
    at_risk = F.col("all_requests") - F.col("left") + F.col("requests")
    # a sum of logarithms; where all at risk closed, the share is 0 from then on
    steps = ranked.select(
        "complaint_type", "us", "all_requests", "all_closed", "closed",
        F.when(F.col("closed") < at_risk, F.log1p(-F.col("closed") / at_risk)).otherwise(F.lit(0.0)).alias("fall"),
        (F.col("closed") == at_risk).cast("int").alias("none_left"))
    curve = _with_running(steps, ["complaint_type"], "us", {"fall": "log_open", "none_left": "over"}, 24 * HOUR).withColumn(
        "open", F.when(F.col("over") > 0, F.lit(0.0)).otherwise(F.exp("log_open")))

    def open_after(days: int) -> Column:
        return F.coalesce(F.min(F.when(F.col("us") <= F.lit(24 * days * HOUR), F.col("open"))), F.lit(1.0)).alias(f"open_after_{days}d")

    half = (F.col("closed") > 0) & (F.col("open") <= 0.5 + 1e-9)
    return curve.groupBy("complaint_type").agg(
        F.first("all_requests").alias("requests"), F.first("all_closed").alias("closed"),
        open_after(1), open_after(7), open_after(30), _hours(F.min(F.when(half, F.col("us")))).alias("median_hours"))


def type_sla_targets(stored: DataFrame, members: DataFrame, percent: int = 90, unique: bool = False) -> DataFrame:
    """Per complaint type and quarter, a target from the quarter before, and the requests that miss it.

    The target is the least of the hours that the type's requests closed in the
    previous quarter took such that ``percent`` of them took no longer. It is exact:
    a running count over distinct durations finds it. Of the requests created in
    the quarter, ``breached`` took longer, and ``overdue`` ones are open and have
    already waited longer at the latest creation time in the table.
    """
    def quarter(micros: str) -> Column:
        return F.trunc(dates.utc_date(F.col(micros)), "quarter")

    view = request_view(stored, F.col("created_us").isNotNull() & (~F.col("is_closed") | (F.col("resolution_us") >= 0)), unique)
    rows = view.select("complaint_type_id", "created_us", "resolution_us", quarter("created_us").alias("created_in"),
                       quarter("closed_us").alias("closed_in"))
    past = (attach_names(rows.where("resolution_us is not null").groupBy("complaint_type_id", "closed_in", "resolution_us")
                         .agg(F.count(F.lit(1)).alias("requests")), members, ["complaint_type"])
            .where("complaint_type is not null")
            .groupBy("complaint_type", F.add_months("closed_in", 3).alias("quarter_start"), "resolution_us")
            .agg(F.sum("requests").alias("requests")))
    keys = ["complaint_type", "quarter_start"]
    history = past.groupBy(*keys).agg(F.sum("requests").alias("history"))
    counted = _with_running(past, keys, "resolution_us", {"requests": "so_far"}, 24 * HOUR).join(history, keys)
    enough = F.col("so_far") * 100 >= F.col("history") * percent
    targets = counted.where(enough).groupBy(*keys).agg(F.first("history").alias("history"), F.min("resolution_us").alias("target_us"))
    # created requests are summed per id and target's quarter after joining the few targets
    named = attach_names(rows, members, ["complaint_type"]).where("complaint_type is not null")
    created = named.join(targets.select(*keys, "target_us"), (named["complaint_type"] == targets["complaint_type"])
                         & (named["created_in"] == targets["quarter_start"])).select(targets["complaint_type"], "quarter_start",
                                                                                  "target_us", "created_us", "resolution_us")
    late = F.col("resolution_us") > F.col("target_us")
    waits = F.col("resolution_us").isNull() & (F.col("latest_us") - F.col("created_us") > F.col("target_us"))
    found = (created.crossJoin(F.broadcast(_latest_creation(stored))).groupBy(*keys)  # one row
             .agg(F.count("resolution_us").alias("measured"), F.count_if(late).alias("breached"), F.count_if(waits).alias("overdue")))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("measured", "breached", "overdue")}
    return (targets.join(found, keys, "left").withColumns(counts)
            .select(*keys, "history", _hours(F.col("target_us")).alias("target_hours"), "measured", "breached",
                    F.when(F.col("measured") > 0, 100.0 * F.col("breached") / F.col("measured")).alias("breached_pct"), "overdue"))


def agency_backlog_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return agency_backlog_history(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def time_to_close_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_to_close_curve(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))


def type_sla_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    return type_sla_targets(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder))
