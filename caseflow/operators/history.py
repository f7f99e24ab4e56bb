"""What the fetch history tells: replays, late pages, resends, reopenings.

Every per-key question here is answered by one aggregate over the key (or one
key-partitioned window): a request arrives a handful of times, once per run
whose window holds its creation date, so per-key groups stay small, and the
per-key reductions combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.functions import keys
from caseflow.operators.arrivals import VALUE_FIELDS, arrival_order, distinct_arrivals, source_window_count, with_keys
from caseflow.schemas import ARRIVAL
from caseflow.sources import tables
from caseflow.sources.json_pages import decode_pages, page_sizes

PAGE = ["run_id", "page"]


def arrived_closed(col: Column) -> Column:
    """An arrival is closed when its closing text is neither null nor empty."""
    return col.isNotNull() & (col != "")


def replayed_pages(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages landed more than once, in the decoded records or the page store."""
    from_records = (records.groupBy(*ARRIVAL).agg(F.count(F.lit(1)).alias("copies"))
                    .groupBy(*PAGE).agg(F.max("copies").alias("copies"))
                    .where(F.col("copies") >= 2)
                    .select(F.lit("records").alias("source"), *PAGE, "copies"))
    from_pages = (pages.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") >= 2)
                  .select(F.lit("pages").alias("source"), *PAGE, "copies"))
    return from_records.unionByName(from_pages)


def late_page_arrivals(pages: DataFrame, block_pages: int = 1000, bucket_seconds: int = 3600) -> DataFrame:
    """Pages overtaken by a higher page of the same run that landed earlier.

    A run can hold a large share of all pages, so no step keeps a whole run in
    one task:

    * a page is late when it landed after the earliest landing among the run's
      higher pages. That suffix minimum is computed in blocks of
      ``block_pages`` pages: one window over each run's block minima (pages /
      ``block_pages`` rows) and one window inside each block;
    * for late pages only, the overtaking pages are counted with a range join
      bucketed by landing time: a late page is paired just with the pages of its
      run landed within its lateness interval, split into ``bucket_seconds``
      buckets.
    """
    distinct = (pages.groupBy(*PAGE).agg(F.min("landed_at").alias("landed_at"))
                .withColumn("block", F.floor(F.col("page") / F.lit(block_pages))))
    block_min = distinct.groupBy("run_id", "block").agg(F.min("landed_at").alias("block_min"))
    later_blocks = Window.partitionBy("run_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    block_suffix = block_min.select("run_id", "block", F.min("block_min").over(later_blocks).alias("later_min"))
    in_block = Window.partitionBy("run_id", "block").orderBy(F.desc("page")).rowsBetween(Window.unboundedPreceding, -1)
    candidates = (distinct.withColumn("block_later_min", F.min("landed_at").over(in_block))
                  .join(block_suffix, ["run_id", "block"])
                  .withColumn("earliest_higher", F.least("block_later_min", "later_min")))
    late = (candidates.where(F.col("earliest_higher") < F.col("landed_at"))
            .select(*PAGE, "landed_at", "earliest_higher"))

    def bucket(ts):
        return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))

    spans = late.withColumn("bucket", F.explode(F.sequence(bucket(F.col("earliest_higher")),
                                                           bucket(F.col("landed_at")))))
    others = distinct.select(F.col("run_id"), F.col("page").alias("o_page"), F.col("landed_at").alias("o_landed"),
                             bucket(F.col("landed_at")).alias("bucket"))
    pairs = (spans.join(others, ["run_id", "bucket"])
             .where((F.col("o_page") > F.col("page")) & (F.col("o_landed") < F.col("landed_at"))))
    return (pairs.groupBy(*PAGE, "landed_at")
            .agg(F.count(F.lit(1)).alias("overtaken_by")))


def load_summary(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: pages, records fetched, records skipped for a bad key, requests.

    Landed pages count by their array length (``'[]'`` pages included); the
    requests of landed pages come from the decoded records. Copies of a page are
    dropped after decoding, so that no page body is shuffled or sorted.
    """
    arrivals = with_keys(distinct_arrivals(records, ["unique_key"])).select("run_id", "page", "key")
    decoded = (decode_pages(pages, keep_duplicates=True)
               .select(*ARRIVAL, keys.usable_key(F.col("unique_key")).alias("key")).distinct())
    rows = arrivals.unionByName(decoded.drop("position"))
    per_run_records = (rows.groupBy("run_id")
                       .agg(F.count(F.lit(1)).alias("fetched_records"),
                            F.count_if(F.col("key").isNull()).alias("skipped"),
                            F.count_distinct("key").alias("requests")))
    record_pages = arrivals.select(*PAGE).distinct()
    landed_pages = page_sizes(pages).select(*PAGE)
    per_run_pages = (record_pages.unionByName(landed_pages).distinct()
                     .groupBy("run_id").agg(F.count(F.lit(1)).alias("pages")))
    return (per_run_pages.join(per_run_records, "run_id", "left")
            .select("run_id", F.col("pages").cast("bigint").alias("pages"),
                    F.coalesce("fetched_records", F.lit(0)).cast("bigint").alias("fetched"),
                    F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")))


def load_progress(records: DataFrame, pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: records fetched and skipped against the source's count estimate.

    The estimate is what the source's count request answers for the run's
    window (the run's records, decoded or landed as pages, created inside it); ``pct_of_estimate`` is the
    share of that estimate the run fetched, null when the estimate is zero.
    Runs without fetched records are listed with zeros.
    """
    summary = load_summary(records, pages).select("run_id", "fetched", "skipped")
    fields = [*ARRIVAL, "created_date"]
    received = records.select(*fields).unionByName(decode_pages(pages).select(*fields))
    estimate = source_window_count(runs, received).select(
        "run_id", F.col("records_in_window").alias("estimate"))
    return (estimate.join(summary, "run_id", "full_outer")
            .select("run_id",
                    F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                    F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
                    F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimate"))
            .withColumn("pct_of_estimate",
                        F.when(F.col("estimate") > 0, F.lit(100.0) * F.col("fetched") / F.col("estimate"))))


def keyed_arrivals(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct arrivals with a usable key, the key as ``unique_key`` BIGINT."""
    fields = None if columns is None else ["unique_key", *columns]
    return (with_keys(distinct_arrivals(records, fields)).where(F.col("key").isNotNull())
            .drop("unique_key").withColumnRenamed("key", "unique_key"))


def resend_history(records: DataFrame) -> DataFrame:
    """How often each request arrived, in how many runs and versions."""
    version = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    return (keyed_arrivals(records, VALUE_FIELDS)
            .groupBy("unique_key")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count_distinct("run_id").alias("runs"),
                 F.count_distinct(version).alias("versions"),
                 F.min("run_id").alias("first_run_id"),
                 F.max("run_id").alias("last_run_id")))


def reopened_requests(records: DataFrame) -> DataFrame:
    """Requests that arrived closed and later arrived open again.

    A window per key, in arrival order, carries the latest closed arrival seen
    so far; the first open arrival after one is the reopening.
    """
    by_key = Window.partitionBy("unique_key").orderBy(*ARRIVAL)
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    closed = arrived_closed(F.col("closed_date"))
    marked = (keyed_arrivals(records, ["closed_date"])
              .select("unique_key", *ARRIVAL, "closed_date", closed.alias("closed"))
              .withColumn("last_closed", F.max(F.when(F.col("closed"), F.struct(
                  arrival_order().alias("at"), F.col("run_id").alias("run_id"),
                  F.col("closed_date").alias("closed_date")))).over(before)))
    reopen = F.when(~F.col("closed") & F.col("last_closed").isNotNull(),
                    F.struct(arrival_order().alias("at"), F.col("run_id").alias("run_id"),
                             F.col("last_closed").alias("last_closed")))
    per_key = (marked.groupBy("unique_key")
               .agg(F.min(reopen).alias("reopen"),
                    F.max_by(~F.col("closed"), arrival_order()).alias("open_now")))
    return (per_key.where(F.col("reopen").isNotNull())
            .select("unique_key",
                    F.col("reopen.last_closed.run_id").alias("closed_run_id"),
                    F.col("reopen.run_id").alias("reopened_run_id"),
                    F.col("reopen.last_closed.closed_date").alias("closed_date"),
                    "open_now"))


def late_closures(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Requests first fetched open whose closure arrived in a later run."""
    closed = arrived_closed(F.col("closed_date"))
    first_closed = F.when(closed, F.struct(arrival_order().alias("at"), F.col("run_id").alias("run_id"),
                                           F.col("closed_date").alias("closed_date")))
    per_key = (keyed_arrivals(records, ["closed_date"])
               .groupBy("unique_key")
               .agg(F.min_by(F.struct(F.col("run_id").alias("run_id"), closed.alias("closed")),
                             arrival_order()).alias("first"),
                    F.min(first_closed).alias("first_closed")))
    found = per_key.where(~F.col("first.closed") & F.col("first_closed").isNotNull())
    kinds = runs.select(F.col("run_id").alias("kind_run"), "run_kind")
    return (found.join(kinds, F.col("first_closed.run_id") == F.col("kind_run"), "left")
            .select("unique_key",
                    F.col("first.run_id").alias("first_run_id"),
                    F.col("first_closed.run_id").alias("closed_run_id"),
                    F.col("first_closed.closed_date").alias("closed_date"),
                    "run_kind"))


def replayed_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    return replayed_pages(tables.request_records(spark, folder), tables.request_pages(spark, folder))


def late_page_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_page_arrivals(tables.request_pages(spark, folder))


def load_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_summary(tables.request_records(spark, folder), tables.request_pages(spark, folder))


def load_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_progress(tables.request_records(spark, folder), tables.request_pages(spark, folder),
                         tables.load_runs(spark, folder))


def resend_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return resend_history(tables.request_records(spark, folder))


def reopened_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return reopened_requests(tables.request_records(spark, folder))


def late_closures_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_closures(tables.request_records(spark, folder), tables.load_runs(spark, folder))
