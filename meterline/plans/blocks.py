"""Single building blocks applied to the tables, one runner each.

The daily jobs are compositions of a few operators: scans and sinks,
projections, filters, scalar column functions. These runners apply one
block to the given tables so that each can be run, timed and checked on
its own, at the tables' full size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import (
    batch_id_from_name,
    month_key,
    run_number,
    usage_hours,
    usage_seconds,
)
from meterline.plans import runs
from meterline.plans.table_jobs import TABLE_COLUMNS, load_full_table
from meterline.session import database_for, scratch_path
from meterline.sources import files
from meterline.sources import trip_table as tt

SCAN_PARQUET_SQL = "SELECT * FROM trip_records"
SCAN_TABLE_SQL = "SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trip_records"
SINK_PARQUET_OVERWRITE_SQL = "SELECT * FROM trip_records"
PROJECT_ADD_COLUMN_SQL = SCAN_TABLE_SQL
PROJECT_RENAME_SQL = "SELECT LocationID, Borough AS PickupBorough, Zone, service_zone FROM zone_lookup"
PROJECT_DROP_SQL = "SELECT Borough FROM zone_lookup"
PROJECT_SELECT_SQL = "SELECT PULocationID, tpep_pickup_datetime, fare_amount FROM trip_records"
FILTER_JOB_TYPE_SQL = (
    "SELECT * FROM usage_log WHERE job_type IN "
    "('trip_enrich', 'zone_revenue', 'payment_tips', 'zone_running_fare')"
)
FILTER_HAS_BATCH_ID_SQL = """
SELECT uuid, run_id, job_type, name, split_part(name, '/', -1) AS batch_id FROM job_runs
WHERE split_part(name, '/', -1) <> ''
"""
FN_MONTH_KEY_SQL = "SELECT tpep_pickup_datetime, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trip_records"
FN_BATCH_ID_SQL = "SELECT name, split_part(name, '/', -1) AS batch_id FROM job_runs"
FN_RUN_NUMBER_SQL = (
    "SELECT run_id, TRY_CAST(regexp_extract(run_id, '([0-9]+)$', 1) AS BIGINT) AS run_number FROM usage_log"
)
FN_USAGE_SECONDS_SQL = (
    "SELECT uuid, coalesce(runtime_info.approximate_usage.milli_dcu_seconds / 1000, 0.0) AS duration_seconds "
    "FROM job_runs"
)
FN_USAGE_HOURS_SQL = (
    "SELECT uuid, coalesce(runtime_info.usage_metrics.total_dcu_hours, 0.0) AS total_dcu_hours FROM job_runs"
)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A raw trip batch file read with its own schema."""
    return files.read_parquet(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")


def scan_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The current state of the partitioned trip table, all partitions, after
    loading every batch."""
    table = f"{database_for(spark, database, 'scan_table')}.trips"
    load_full_table(spark, files.trip_records(spark, tables_dir), table)
    return tt.read_table(spark, table).select(*TABLE_COLUMNS)


def sink_parquet_overwrite(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the trips to one folder twice; the second write replaces the
    first, so reading back gives the rows once."""
    path = path or scratch_path(spark, "sink_parquet_overwrite")
    trips = files.trip_records(spark, tables_dir)
    files.write_parquet(trips, path)
    files.write_parquet(trips, path)
    return spark.read.parquet(path)


def project_add_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its pickup ``month`` added."""
    return tt.with_month(files.trip_records(spark, tables_dir))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with ``Borough`` renamed to ``PickupBorough``."""
    return files.zone_lookup(spark, tables_dir).withColumnRenamed("Borough", "PickupBorough")


def project_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup without its key, zone name and service zone."""
    return files.zone_lookup(spark, tables_dir).drop("LocationID", "Zone", "service_zone")


def project_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three trip columns the running-fare job keeps, in order."""
    return files.trip_records(spark, tables_dir).select("PULocationID", "tpep_pickup_datetime", "fare_amount")


def filter_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage-log lines of the four analytic job types (exact text)."""
    log = files.usage_log(spark, tables_dir)
    return log.where(F.col("job_type").isin(runs.ANALYTIC_JOB_TYPES))


def filter_has_batch_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job records with a batch id; a null or ``/``-terminated name has none."""
    recs = files.job_runs(spark, tables_dir).select(
        "uuid", "run_id", "job_type", "name", batch_id_from_name("name").alias("batch_id")
    )
    return recs.where(F.col("batch_id") != "")


def fn_month_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's pickup time and its ``yyyy-MM`` month."""
    trips = files.trip_records(spark, tables_dir)
    return trips.select("tpep_pickup_datetime", month_key("tpep_pickup_datetime").alias("month"))


def fn_batch_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job record's resource name and the batch id it ends in."""
    return files.job_runs(spark, tables_dir).select("name", batch_id_from_name("name").alias("batch_id"))


def fn_run_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usage-log line's run id and its trailing run number."""
    return files.usage_log(spark, tables_dir).select("run_id", run_number("run_id").alias("run_number"))


def fn_usage_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job record's usage seconds, 0 when missing."""
    recs = files.job_runs(spark, tables_dir)
    return recs.select("uuid", F.coalesce(usage_seconds("runtime_info"), F.lit(0.0)).alias("duration_seconds"))


def fn_usage_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job record's compute-unit hours, 0 when missing."""
    recs = files.job_runs(spark, tables_dir)
    return recs.select("uuid", F.coalesce(usage_hours("runtime_info"), F.lit(0.0)).alias("total_dcu_hours"))
