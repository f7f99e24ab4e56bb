"""CSV export of the four published reports, and the whole analysis run.

Each report is rendered to CSV lines with Spark expressions: null is an empty
field, integers are plain, doubles use their shortest round-trip decimal form
with at least one decimal (``6.0``), dates are ``YYYY-MM-DD``, and a text field
holding a comma, quote or line break is double-quoted with quotes doubled. The
lines are numbered (header first) and written as one text file per report; a
report is at most a few hundred rows (15 agencies, 15 types, the boroughs, the
months), so one writer task per file is the right size.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.plans import audits, boroughs, time_series, workload
from caseflow.schemas import DIMENSION_ID_COLUMNS
from caseflow.session import materialize, run_folder
from caseflow.sources import tables

# Published file names, headers and source columns of the four exported reports.
EXPORTS = [
    ("q1_busiest_agencies.csv",
     ["agency", "total_requests", "closed_requests", "resolution_rate_pct", "avg_resolution_hours"],
     ["agency", "total_requests", "closed_requests", "resolution_rate_pct", "avg_resolution_hours"]),
    ("q2_resolution_difficulty.csv",
     ["complaint_type", "total_requests", "avg_resolution_days", "min_resolution_days", "max_resolution_days"],
     ["complaint_type", "total_requests", "avg_resolution_days", "min_resolution_days", "max_resolution_days"]),
    ("q4_borough_stats.csv",
     ["borough", "Total Requests", "Avg Resolution Hours"],
     ["borough", "total_requests", "avg_resolution_hours"]),
    ("q5_monthly_trends.csv",
     ["Month", "Total Requests", "month_date"],
     ["month", "total_requests", "month_date"]),
]


def csv_text(col: Column, data_type: T.DataType) -> Column:
    """One CSV field of a column (see module doc); null gives an empty field."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = col.cast("string")
        plain = F.when(text.contains("E"), col.cast("decimal(38,18)").cast("string")).otherwise(text)
        trimmed = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
        field = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
        field = F.when(F.isnan(col), F.lit("nan")).otherwise(field)
    elif isinstance(data_type, T.DateType):
        field = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(data_type, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
        field = F.when(col.rlike('[,"\\r\\n]'), quoted).otherwise(col)
    else:
        field = col.cast("string")
    return F.coalesce(field, F.lit(""))


def csv_lines(report: DataFrame, file_name: str, header: list[str], columns: list[str],
              order: list[Column]) -> DataFrame:
    """``file, line_number, line`` for the header and each row in ``order``."""
    types = {f.name: f.dataType for f in report.schema.fields}
    line = F.concat_ws(",", *[csv_text(F.col(c), types[c]) for c in columns])
    body = (report.withColumn("line_number", (F.row_number().over(Window.orderBy(*order)) + 1).cast("int"))
            .select(F.lit(file_name).alias("file"), "line_number", line.alias("line")))
    head = report.sparkSession.createDataFrame([(file_name, 1, ",".join(header))],
                                               "file string, line_number int, line string")
    return head.unionByName(body)


def exported_reports(stored: DataFrame, members: DataFrame, unique: bool = False) -> list[DataFrame]:
    """The four reports as CSV lines, in their published row orders."""
    orders = [
        [F.desc("total_requests"), F.asc("agency")],
        [F.desc_nulls_last("avg_resolution_days"), F.asc("complaint_type")],
        [F.desc("total_requests"), F.asc("borough")],
        [F.asc("month")],
    ]
    reports = [workload.agency_workload(stored, members, unique=unique),
               workload.resolution_difficulty(stored, members, unique=unique),
               boroughs.borough_summary(stored, members, unique=unique),
               time_series.monthly_volume(stored, unique=unique)]
    return [csv_lines(report, name, header, columns, order)
            for report, (name, header, columns), order in zip(reports, EXPORTS, orders)]


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write numbered lines as one plain file ``path``, which must not exist yet.

    Spark writes a folder; its only part is then renamed within the same file
    system, and the folder, made here, is removed.
    """
    spark = lines.sparkSession
    folder = f"{path}.{uuid.uuid4().hex[:12]}"
    (lines.repartition(1).sortWithinPartitions("line_number").select("line")
     .write.mode("errorifexists").text(folder))
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, made = hadoop.Path(path), hadoop.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = files.globStatus(hadoop.Path(folder, "part-*"))[0].getPath()
    if files.exists(target) or not files.rename(part, target):
        raise FileExistsError(f"cannot write {path}; its lines are in {folder}")
    files.delete(made, True)


def write_reports(stored: DataFrame, members: DataFrame, out_dir: str, unique: bool = False) -> DataFrame:
    """Write the four CSV files into ``out_dir``; return their numbered lines."""
    lines = [materialize(df) for df in exported_reports(stored, members, unique)]
    for df, (name, _, _) in zip(lines, EXPORTS):
        write_text_file(df, f"{out_dir.rstrip('/')}/{name}")
    return reduce(DataFrame.unionByName, lines)


def report_csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return write_reports(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder),
                         run_folder(spark, "reports"))


def all_reports(stored: DataFrame, members: DataFrame, unique: bool = False) -> dict[str, DataFrame]:
    """Every report over the warehouse tables, by name."""
    return {
        "agency_workload": workload.agency_workload(stored, members, unique=unique),
        "resolution_difficulty": workload.resolution_difficulty(stored, members, unique=unique),
        "weekday_profile": time_series.weekday_profile(stored, unique=unique),
        "hourly_profile": time_series.hourly_profile(stored, unique=unique),
        "borough_complaints": boroughs.borough_complaints(stored, members, unique=unique),
        "borough_top_complaints": boroughs.borough_top_complaints(stored, members, unique=unique),
        "borough_summary": boroughs.borough_summary(stored, members, unique=unique),
        "daily_trend": time_series.daily_trend(stored, unique=unique),
        "monthly_volume": time_series.monthly_volume(stored, unique=unique),
        "recent_months": time_series.recent_months(stored, unique=unique),
        "descriptor_top_per_type": audits.descriptor_top_per_type(stored, members, unique=unique),
    }


def analysis_run(stored: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Write every report as a table, the four published ones also as CSV, and list them.

    Copies of requests are dropped once for all reports. Returns ``report,
    rows`` per report, counted in the tables written to ``out_dir``.
    """
    spark, counts = stored.sparkSession, []
    requests = (stored.select("unique_key", "created_date", "closed_date", *DIMENSION_ID_COLUMNS.values())
                .dropDuplicates(["unique_key"]).persist())
    try:
        write_reports(requests, members, out_dir, unique=True)
        for name, report in all_reports(requests, members, unique=True).items():
            path = f"{out_dir.rstrip('/')}/{name}"
            report.write.mode("errorifexists").parquet(path)
            counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("report"), "rows"))
    finally:
        requests.unpersist()
    return reduce(DataFrame.unionByName, counts)


def analysis_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis_run(tables.stored_requests(spark, folder), tables.dimension_members(spark, folder),
                        run_folder(spark, "analysis"))
