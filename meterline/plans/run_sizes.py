"""What job runs cost for the size their trip table had when they ran, and
whether they get cheaper at equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import usage_seconds
from meterline.plans.runs import ANALYTIC_JOB_TYPES, distinct_records
from meterline.sources import files

RUN_USAGE_PER_TRIP_SQL = """
WITH r AS (
    SELECT DISTINCT uuid, dag_id, run_id, job_type, create_time,
           runtime_info.approximate_usage.milli_dcu_seconds / 1000 AS usage_seconds
    FROM job_runs WHERE job_type IN ('trip_enrich', 'zone_revenue', 'payment_tips', 'zone_running_fare')
), s AS (
    SELECT dag_id, committed_at, snapshot_id,
           CAST(coalesce(list_sum(list_transform(partitions, lambda p: p.trips)), 0) AS BIGINT) AS table_trips
    FROM table_snapshots
)
SELECT uuid, r.dag_id, run_id, job_type, usage_seconds, table_trips,
       usage_seconds * 1000000 / nullif(table_trips, 0) AS seconds_per_million_trips
FROM r LEFT JOIN s ON r.dag_id = s.dag_id AND committed_at <= create_time
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY committed_at DESC NULLS LAST, snapshot_id DESC) = 1
"""


USAGE_TREND_AT_EQUAL_SIZE_SQL = f"""
WITH u AS (
    SELECT u.job_type, u.usage_seconds AS y, u.table_trips / 1e6 AS t, epoch_us(r.create_time) / 86400e6 AS d
    FROM ({RUN_USAGE_PER_TRIP_SQL}) u JOIN (SELECT DISTINCT uuid, state, create_time FROM job_runs) r USING (uuid)
    WHERE r.state = 'SUCCEEDED' AND u.usage_seconds IS NOT NULL AND u.table_trips IS NOT NULL
), c AS (  -- centred on the means, and days counted from the first run
    SELECT job_type, y, t, d - min(d) OVER j AS d, y - avg(y) OVER j AS yc, t - avg(t) OVER j AS tc, d - avg(d) OVER j AS dc FROM u WINDOW j AS (PARTITION BY job_type)
), m AS (
    SELECT job_type, count(*) AS runs, avg(y) AS y, avg(t) AS t, avg(d) AS d, sum(dc * dc) AS dd, sum(tc * tc) AS tt, sum(dc * tc) AS dt, sum(dc * yc) AS dy, sum(tc * yc) AS ty
    FROM c GROUP BY job_type
), b AS (
    SELECT *, (dy * tt - ty * dt) / (dd * tt - dt * dt) AS per_day, (ty * dd - dy * dt) / (dd * tt - dt * dt) AS per_million
    FROM m WHERE runs > 2 AND dd * tt - dt * dt > 1e-10 * dd * tt
)
SELECT job_type, m.runs, b.y - per_day * b.d - per_million * b.t AS base_seconds, per_day AS seconds_per_day, per_million AS seconds_per_million_trips
FROM m LEFT JOIN b USING (job_type)
"""

#: Days and table sizes that explain each other to within this share have no unique fit.
_LEAST_INDEPENDENT = 1e-10


def runs_with_table_size(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each analytic job run with the trips its table had.

    A run reads the latest state that its workflow's table had when the run
    was created; of states committed at the same time, the one with the
    greatest id. ``table_trips`` is null if there was no such state.

    Runs and states are put in time order per workflow and day, so a busy
    workflow is many tasks; the last state of the days before comes from a
    summary with one row per workflow and day.
    """
    trips = F.aggregate("partitions", F.lit(0).cast("long"), lambda total, p: total + F.coalesce(p["trips"], F.lit(0)))
    states = snapshots.where("dag_id IS NOT NULL AND committed_at IS NOT NULL").select(
        "dag_id",
        F.col("committed_at").alias("at"),
        F.struct("committed_at", "snapshot_id", F.coalesce(trips, F.lit(0)).alias("trips")).alias("table"),
    )
    records = distinct_records(runs.where(F.col("job_type").isin(ANALYTIC_JOB_TYPES))).select(
        "dag_id",
        F.col("create_time").alias("at"),
        F.struct("uuid", "run_id", "job_type", "state", usage_seconds("runtime_info").alias("usage_seconds")).alias("run"),
    )
    events = states.unionByName(records, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    until_now = Window.partitionBy("dag_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days_before = Window.partitionBy("dag_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("dag_id", "day").agg(F.max("table").alias("table"))
    days = days.select("dag_id", "day", F.max("table").over(days_before).alias("earlier"))
    read = events.withColumn("table", F.max("table").over(until_now)).where("run IS NOT NULL").join(days, ["dag_id", "day"], "left")
    return read.select("dag_id", F.col("at").alias("create_time"), "run.*", F.coalesce("table", "earlier")["trips"].alias("table_trips"))


def run_usage_per_trip(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Usage seconds per million trips of each analytic job run."""
    per_million = F.when(F.col("table_trips") != 0, F.col("usage_seconds") * 1_000_000 / F.col("table_trips"))
    return runs_with_table_size(runs, snapshots).select(
        "uuid", "dag_id", "run_id", "job_type", "usage_seconds", "table_trips", per_million.alias("seconds_per_million_trips")
    )


def usage_trend_at_equal_size(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How the usage of each analytic job changes per day if its table keeps
    its size.

    The least-squares fit of ``base_seconds + seconds_per_day * days +
    seconds_per_million_trips * millions of trips`` to the successful runs,
    with days counted from the job's first one. It is solved from means and
    covariances, so one grouped pass is enough. The three are null where the
    fit has no unique solution, as with fewer than three runs or a table
    that never changes.
    """
    read = runs_with_table_size(runs, snapshots).where("state = 'SUCCEEDED' AND usage_seconds IS NOT NULL AND table_trips IS NOT NULL")
    points = read.select("job_type", F.col("usage_seconds").alias("y"), (F.col("table_trips") / 1e6).alias("t"), (F.unix_micros("create_time") / 86_400e6).alias("d"))
    means = points.groupBy("job_type").agg(
        F.count("*").alias("runs"), F.min("d").alias("first"), *(F.avg(name).alias(name) for name in "ytd"),
        *(F.covar_pop(a, b).alias(a + b) for a, b in ("dd", "tt", "dt", "dy", "ty")),
    )
    d, t, dd, tt, dt, dy, ty = map(F.col, ("d", "t", "dd", "tt", "dt", "dy", "ty"))
    spread = dd * tt - dt * dt
    unique = (F.col("runs") > 2) & (spread > _LEAST_INDEPENDENT * dd * tt)
    fitted = means.withColumns({
        "seconds_per_day": F.when(unique, F.try_divide(dy * tt - ty * dt, spread)),
        "seconds_per_million_trips": F.when(unique, F.try_divide(ty * dd - dy * dt, spread)),
    })
    base = F.col("y") - F.col("seconds_per_day") * (d - F.col("first")) - F.col("seconds_per_million_trips") * t
    return fitted.select("job_type", "runs", base.alias("base_seconds"), "seconds_per_day", "seconds_per_million_trips")


def run_run_usage_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records and table states from ``tables_dir`` and compute
    :func:`run_usage_per_trip`."""
    return run_usage_per_trip(files.job_runs(spark, tables_dir), files.table_snapshots(spark, tables_dir))


def run_usage_trend_at_equal_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records and table states from ``tables_dir`` and compute
    :func:`usage_trend_at_equal_size`."""
    return usage_trend_at_equal_size(files.job_runs(spark, tables_dir), files.table_snapshots(spark, tables_dir))
