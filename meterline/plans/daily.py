"""The daily workflow: change the trip table, run the four analytic jobs
into dated output folders, then log the jobs' usage.

Each day's table change follows a schedule: the first day creates the
table from the first monthly batch, later days append further batches or
retire the oldest month. The analytic jobs then read the current table and
write ``<output_root>/<job>/<date>``; their batch records are turned into
usage-log rows and appended to the CSV log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import run_number
from meterline.plans import runs, trip_jobs
from meterline.plans.table_jobs import monthly_batch
from meterline.session import database_for, scratch_path
from meterline.sources import files
from meterline.sources import trip_table as tt


@dataclass(frozen=True)
class TableChange:
    """What a day does to the trip table: create, append or retire, or keep
    it as it is."""

    action: str
    value: str = ""


# The demonstration schedule: a baseline month, two months of growth, then
# the oldest month retired to keep a sliding window.
DEFAULT_SCHEDULE = (
    TableChange("create", "2023-01"),
    TableChange("append", "2023-02"),
    TableChange("append", "2023-03"),
    TableChange("retire", "2023-01"),
)

# The analytic jobs and the job type under which the batch service logs them.
ANALYTIC_JOBS = {
    "trip_enrich": lambda t, z: trip_jobs.enrich_pickup_borough(t, z),
    "zone_revenue": lambda t, z: trip_jobs.revenue_by_zone_payment(t),
    "payment_tips": lambda t, z: trip_jobs.tips_by_payment(t),
    "zone_running_fare": lambda t, z: trip_jobs.running_fare_by_zone(t),
}


def apply_change(spark: SparkSession, trips: DataFrame, table: str, change: TableChange) -> None:
    """Apply one day's table change: create from a batch, append a batch,
    retire a month, or none (``keep``)."""
    if change.action == "create":
        tt.create_or_replace(monthly_batch(trips, change.value), table)
    elif change.action == "append":
        tt.append_batch(spark, monthly_batch(trips, change.value), table)
    elif change.action == "retire":
        tt.retire_month(spark, table, change.value)
    elif change.action != "keep":
        raise ValueError(f"unknown table change {change.action!r}")


def run_day(
    spark: SparkSession,
    day_number: int,
    run_date: dt.date,
    change: TableChange,
    trips: DataFrame,
    zones: DataFrame,
    job_records: DataFrame,
    table: str,
    output_root: str,
    log_path: str,
) -> list[tuple[str, str]]:
    """One day of the workflow. Returns the (job type, output folder) pairs.

    The four analytic jobs read the same table state and are independent,
    so they are submitted together as concurrent Spark jobs (one thread
    each only starts a job; the work runs on the cluster) and share the
    cluster's executors.
    """
    apply_change(spark, trips, table, change)
    current = tt.read_table(spark, table)
    written = [
        (job_type, f"{output_root}/{job_type}/{run_date.isoformat()}") for job_type in ANALYTIC_JOBS
    ]
    with ThreadPoolExecutor(max_workers=len(written)) as pool:
        futures = [
            pool.submit(files.write_parquet, ANALYTIC_JOBS[job_type](current, zones), folder)
            for job_type, folder in written
        ]
        for future in futures:
            future.result()
    todays = job_records.where(run_number("run_id") == day_number)
    files.append_run_log(runs.log_rows(todays), log_path)
    return written


def daily_batch_run(
    spark: SparkSession,
    tables_dir: str,
    schedule: Sequence[TableChange] = DEFAULT_SCHEDULE,
    first_date: dt.date = dt.date(2023, 4, 1),
    database: str | None = None,
    output_root: str | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Run the workflow for each day of ``schedule``.

    Usage rows for day ``n`` come from the job records of run ``run_<n>``.
    Returns one row per (day, job) with its output folder and the number of
    rows it wrote, counted by Spark from the written files.
    """
    table = f"{database_for(spark, database, 'daily_batch_run')}.trips"
    output_root = output_root or scratch_path(spark, "daily_outputs")
    log_path = log_path or scratch_path(spark, "usage_log")
    trips = files.trip_records(spark, tables_dir)
    zones = files.zone_lookup(spark, tables_dir)
    job_records = files.job_runs(spark, tables_dir)
    report = None
    for i, change in enumerate(schedule, start=1):
        date = first_date + dt.timedelta(days=i - 1)
        for job_type, folder in run_day(
            spark, i, date, change, trips, zones, job_records, table, output_root, log_path
        ):
            counted = spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(date).alias("run_date"),
                F.lit(f"{change.action} {change.value}".strip()).alias("table_change"),
                F.lit(job_type).alias("job_type"),
                F.lit(folder).alias("output_path"),
                "rows_written",
            )
            report = counted if report is None else report.unionByName(counted)
    return report


def run_daily_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the default four-day schedule on the tables in ``tables_dir``."""
    return daily_batch_run(spark, tables_dir)


FIVE_DAYS = (*DEFAULT_SCHEDULE, TableChange("keep"))

FIVE_DAY_SCHEDULE_SQL = """
WITH t AS (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trip_records),
days AS (
    SELECT 1 AS run_day, * FROM t WHERE source_batch = '2023-01'
    UNION ALL SELECT 2, * FROM t WHERE source_batch IN ('2023-01', '2023-02')
    UNION ALL SELECT 3, * FROM t WHERE source_batch IN ('2023-01', '2023-02', '2023-03')
    UNION ALL SELECT d, t.* FROM t, (VALUES (4), (5)) v(d)
    WHERE source_batch IN ('2023-01', '2023-02', '2023-03') AND month IS DISTINCT FROM '2023-01'
)
SELECT run_day, PULocationID, payment_type,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue, count(*) AS trip_count
FROM days GROUP BY ALL
"""


def run_five_day_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the workflow for five days on one table: a baseline month, two
    months of growth, the oldest month retired, and a day without a change.
    Returns each day's revenue per zone and payment type, read back from the
    day's output folder, with its ``run_day``."""
    days = daily_batch_run(spark, tables_dir, FIVE_DAYS).where(F.col("job_type") == "zone_revenue")
    result = None
    for day, row in enumerate(days.orderBy("run_date").collect(), start=1):  # one row per day
        own = spark.read.parquet(row.output_path).select(F.lit(day).alias("run_day"), "*")
        result = own if result is None else result.unionByName(own)
    return result
