"""Command line: ``python -m caseflow <command> ...`` (run with spark-submit on a cluster).

Commands:

* ``fetch URL TARGET [--start DATE] [--end DATE] [--page-size N] [--token TOKEN]``:
  fetch a creation window of the remote service (by default the last seven days
  and today), load it into the new folder TARGET and write every report there.
* ``load FOLDER TARGET``: load FOLDER's fetched records over its warehouse into
  the new folder TARGET.
* ``report NAME FOLDER [--out PATH] [--unique]``: run one report; print it, or
  write it as Parquet to PATH. ``--unique`` declares the fact table one row per
  key (a snapshot written by ``load``), which skips the deduplicating shuffle.
* ``analysis FOLDER OUT``: run every report and export the four CSV files.
* ``stream LANDING BASE STATE CHECKPOINT``: apply all landed pages available
  now to the warehouse state.
* ``compact BASE STATE NEW_BASE NEW_STATE``: fold the stream's state into a
  new snapshot.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caseflow.plans import approximate, audits, boroughs, closing, export, fetch, models, time_series, warehouse, workload
from caseflow.session import build_session
from caseflow.sources import tables
from caseflow.streaming import page_stream

REPORT_MODULES = [workload, closing, boroughs, time_series, audits, approximate, models]


def report_function(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and hasattr(module, f"{name}_job"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def run_report(spark, name: str, folder: str, unique: bool = False):
    """One report over the warehouse tables of ``folder``."""
    fn = report_function(name)
    params = inspect.signature(fn).parameters
    args = [tables.stored_requests(spark, folder)]
    if "members" in params:
        args.append(tables.dimension_members(spark, folder))
    kwargs = {"unique": True} if unique and "unique" in params else {}
    return fn(*args, **kwargs)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m caseflow", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    fetched = sub.add_parser("fetch")
    fetched.add_argument("url")
    fetched.add_argument("target")
    fetched.add_argument("--start")
    fetched.add_argument("--end")
    fetched.add_argument("--page-size", type=int, default=5000)
    fetched.add_argument("--token")
    load = sub.add_parser("load")
    load.add_argument("folder")
    load.add_argument("target")
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("folder")
    report.add_argument("--out")
    report.add_argument("--unique", action="store_true")
    report.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    analysis = sub.add_parser("analysis")
    analysis.add_argument("folder")
    analysis.add_argument("out")
    stream = sub.add_parser("stream")
    for arg in ("landing", "base", "state", "checkpoint"):
        stream.add_argument(arg)
    compact = sub.add_parser("compact")
    for arg in ("base", "state", "new_base", "new_state"):
        compact.add_argument(arg)
    return p


def main(argv: list[str] | None = None, spark=None) -> int:
    args = parser().parse_args(argv)
    spark = spark or build_session()
    if args.command == "fetch":
        _, fetched = fetch.fetch_load_report(spark, args.url, args.target, args.start, args.end, args.token,
                                             page_size=args.page_size)
        print(fetched)
    elif args.command == "load":
        warehouse.run_load(spark, tables.stored_requests(spark, args.folder),
                           tables.dimension_members(spark, args.folder),
                           tables.request_records(spark, args.folder), args.target)
    elif args.command == "report":
        df = run_report(spark, args.name, args.folder, args.unique)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "analysis":
        export.analysis_run(tables.stored_requests(spark, args.folder),
                            tables.dimension_members(spark, args.folder), args.out).show(truncate=False)
    elif args.command == "stream":
        pages = page_stream.page_stream(spark, args.landing)
        page_stream.start_incremental_load(pages, args.base, args.state, args.checkpoint).awaitTermination()
    elif args.command == "compact":
        page_stream.compact(spark, args.base, args.state, args.new_base, args.new_state)
    return 0


if __name__ == "__main__":
    sys.exit(main())
