"""Command-line entry point for scheduled runs.

Submit with ``spark-submit --py-files meterline.zip meterline/cli.py <command>
...``, where ``meterline.zip`` holds the package (or run
``python -m meterline.cli`` for a local session). Commands:

* ``table create|append --table T --batch-file F`` - create the month-
  partitioned trip table from a batch file, or append one (checked by name).
* ``table retire --table T --month M`` - delete one month.
* ``table reload --table T --batch-file F --month M`` - restate one month.
* ``table compact --table T`` - rewrite each month into a few large files.
* ``job NAME --table T --output DIR [--lookup CSV]`` - run one of the four
  analytic jobs on the table and write its result as Parquet.
* ``log-usage --records F --log DIR`` - append usage rows of job records
  (Parquet) to the CSV usage log.
* ``trend --log DIR --output DIR`` - write the duration-by-run series.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterline.plans import runs, trip_jobs
from meterline.sources import files
from meterline.sources import trip_table as tt

ANALYTIC_JOBS = ("enrich_pickup_borough", "revenue_by_zone_payment", "tips_by_payment", "running_fare_by_zone")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline")
    sub = parser.add_subparsers(dest="command", required=True)
    table = sub.add_parser("table", help="change the trip table")
    table.add_argument("action", choices=["create", "append", "retire", "reload", "compact"])
    table.add_argument("--table", required=True)
    table.add_argument("--batch-file")
    table.add_argument("--month")
    job = sub.add_parser("job", help="run an analytic job on the trip table")
    job.add_argument("name", choices=ANALYTIC_JOBS)
    job.add_argument("--table", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--lookup", help="zone lookup CSV (enrich_pickup_borough only)")
    usage = sub.add_parser("log-usage", help="append job-record usage to the CSV log")
    usage.add_argument("--records", required=True)
    usage.add_argument("--log", required=True)
    trend = sub.add_parser("trend", help="write the duration-by-run series")
    trend.add_argument("--log", required=True)
    trend.add_argument("--output", required=True)
    return parser


def _need(args: argparse.Namespace, *names: str) -> None:
    missing = [n for n in names if getattr(args, n.replace("-", "_")) is None]
    if missing:
        raise SystemExit(f"{args.command} {getattr(args, 'action', '')}: missing --{', --'.join(missing)}")


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command (see the module docstring) with ``argv`` on ``spark``."""
    args = _parser().parse_args(list(argv))
    if args.command == "table":
        if args.action in ("create", "append"):
            _need(args, "batch-file")
            batch = tt.with_month(files.read_parquet(spark, args.batch_file))
            if args.action == "create":
                tt.create_or_replace(batch, args.table)
            else:
                tt.append_batch(spark, batch, args.table)
        elif args.action == "retire":
            _need(args, "month")
            tt.retire_month(spark, args.table, args.month)
        elif args.action == "reload":
            _need(args, "batch-file", "month")
            tt.reload_month(spark, args.table, tt.with_month(files.read_parquet(spark, args.batch_file)), args.month)
        else:
            tt.compact(spark, args.table)
    elif args.command == "job":
        trips = tt.read_table(spark, args.table)
        if args.name == "enrich_pickup_borough":
            _need(args, "lookup")
            result = trip_jobs.enrich_pickup_borough(trips, files.read_zone_lookup_csv(spark, args.lookup))
        elif args.name == "revenue_by_zone_payment":
            result = trip_jobs.revenue_by_zone_payment(trips)
        elif args.name == "tips_by_payment":
            result = trip_jobs.tips_by_payment(trips)
        else:
            result = trip_jobs.running_fare_by_zone(trips)
        files.write_parquet(result, args.output)
    elif args.command == "log-usage":
        files.append_run_log(runs.log_rows(files.read_parquet(spark, args.records)), args.log)
    else:
        files.write_parquet(runs.duration_trend(files.read_run_log(spark, args.log, typed=False)), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point: run the command given on the command line in the active
    session."""
    spark = SparkSession.builder.appName("meterline").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv)


if __name__ == "__main__":
    main()
