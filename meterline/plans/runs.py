"""Jobs over batch-job records and the usage log they feed.

``job_runs`` holds one record per submitted batch job (records fetched
twice appear as identical rows, so a record is identified by ``uuid``);
``usage_log`` is the append-only CSV log, every field text, with header
lines, shifted lines and unparsable numbers mixed in.

Picking one row per key (latest record, largest usage) is done with a
``max`` over a struct, a reduction that aggregates partially in each task,
rather than with a sort-based window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    batch_id_from_name,
    milli_dcu_seconds,
    parse_measure,
    run_number,
    safe_ratio,
    usage_hours,
    usage_seconds,
    utc_date,
    utc_month,
    week_monday,
)
from meterline.operators.aggregates import exact_percentiles
from meterline.session import database_for, scratch_path
from meterline.sources import files
from meterline.sources import trip_table as tt

# Job types of the four analytic jobs; only these are logged.
ANALYTIC_JOB_TYPES = ["trip_enrich", "zone_revenue", "payment_tips", "zone_running_fare"]
# Every job type the daily workflow submits.
ALL_JOB_TYPES = ["table_change", *ANALYTIC_JOB_TYPES]

_ANALYTIC_SQL = "('trip_enrich', 'zone_revenue', 'payment_tips', 'zone_running_fare')"
_ALL_SQL = "('table_change', 'trip_enrich', 'zone_revenue', 'payment_tips', 'zone_running_fare')"
_USAGE_SQL = "runtime_info.approximate_usage.milli_dcu_seconds / 1000"
_HOURS_SQL = "runtime_info.usage_metrics.total_dcu_hours"
_RECORDS_SQL = "(SELECT DISTINCT * FROM job_runs)"
_SUCCEEDED_SQL = f"(SELECT *, {_USAGE_SQL} AS u FROM {_RECORDS_SQL} WHERE state = 'SUCCEEDED' AND {_USAGE_SQL} IS NOT NULL)"
_NUM_RE = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), {_NUM_RE}) AND isfinite(TRY_CAST(trim({col}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    )


_LOG_ROW_SQL = f"""
SELECT run_id, job_type, split_part(name, '/', -1) AS batch_id,
       coalesce({_USAGE_SQL}, 0.0) AS duration_seconds, coalesce({_HOURS_SQL}, 0.0) AS total_dcu_hours
"""

RUN_METRICS_SQL = f"""
{_LOG_ROW_SQL}
FROM job_runs
WHERE job_type IN {_ANALYTIC_SQL} AND name IS NOT NULL AND split_part(name, '/', -1) <> ''
"""

RUN_LOG_PARSE_SQL = f"""
SELECT run_id, job_type, batch_id, {_num_sql('duration_seconds')} AS duration_seconds,
       {_num_sql('total_dcu_hours')} AS total_dcu_hours,
       CASE WHEN run_id = 'run_id' AND job_type = 'job_type' AND batch_id = 'batch_id'
                 AND duration_seconds = 'duration_seconds' AND total_dcu_hours = 'total_dcu_hours'
            THEN 'header'
            WHEN job_type IS NULL OR job_type NOT IN {_ALL_SQL} THEN 'bad_job_type'
            WHEN {_num_sql('duration_seconds')} IS NULL OR {_num_sql('total_dcu_hours')} IS NULL
            THEN 'bad_number' END AS reject_reason
FROM usage_log
"""

_VALID_LOG_SQL = f"(SELECT * EXCLUDE (reject_reason) FROM ({RUN_LOG_PARSE_SQL}) WHERE reject_reason IS NULL)"

RUN_LOG_DEDUPE_SQL = f"""
SELECT run_id, job_type, batch_id, duration_seconds, total_dcu_hours FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id
        ORDER BY duration_seconds DESC, total_dcu_hours DESC, run_id DESC, job_type DESC) AS rn
    FROM {_VALID_LOG_SQL}
) WHERE rn = 1
"""

JOB_DURATION_TREND_SQL = f"""
SELECT job_type, TRY_CAST(regexp_extract(run_id, '([0-9]+)$', 1) AS BIGINT) AS run_number,
       {_num_sql('duration_seconds')} AS duration_seconds
FROM usage_log WHERE job_type IN {_ANALYTIC_SQL}
"""

RUN_COST_BY_JOB_TYPE_SQL = f"""
SELECT job_type, count(*) AS runs, coalesce(sum({_USAGE_SQL}), 0.0) AS total_usage_seconds,
       coalesce(sum({_HOURS_SQL}), 0.0) AS total_dcu_hours
FROM {_RECORDS_SQL} GROUP BY 1
"""

RUN_DURATION_STATS_BY_JOB_SQL = f"""
SELECT job_type, count(*) AS runs, min(u) AS min_seconds, avg(u) AS avg_seconds,
       quantile_cont(u, 0.5) AS median_seconds, max(u) AS max_seconds
FROM {_SUCCEEDED_SQL} GROUP BY 1
"""

RUN_REGRESSIONS_SQL = f"""
SELECT dag_id, job_type, uuid, create_time, u AS usage_seconds, p AS prev_usage_seconds, u / p AS ratio
FROM (SELECT *, lag(u) OVER (PARTITION BY dag_id, job_type ORDER BY create_time, uuid) AS p
      FROM {_SUCCEEDED_SQL})
WHERE p > 0 AND u >= 1.5 * p
"""

RUN_IMPROVEMENT_TREND_SQL = f"""
WITH w AS (
    SELECT job_type, CAST(date_trunc('week', CAST(timezone('UTC', create_time) AS DATE)) AS DATE) AS week,
           count(*) AS runs, avg(u) AS avg_seconds
    FROM {_SUCCEEDED_SQL} GROUP BY 1, 2
)
SELECT job_type, week, runs, avg_seconds,
       avg_seconds / first_value(avg_seconds) OVER (PARTITION BY job_type ORDER BY week) AS ratio_to_first
FROM w
"""

RUN_STABILITY_BY_MONTH_SQL = f"""
SELECT job_type, strftime(timezone('UTC', create_time), '%Y-%m') AS month, count(*) AS runs,
       avg(u) AS mean_seconds, stddev_pop(u) AS sd_seconds,
       CASE WHEN avg(u) <> 0 THEN stddev_pop(u) / avg(u) END AS cv
FROM {_SUCCEEDED_SQL} GROUP BY 1, 2
"""

MISSING_JOB_RUNS_SQL = f"""
SELECT r.dag_id, r.run_id, t.job_type AS missing_job_type
FROM (SELECT DISTINCT dag_id, run_id FROM job_runs) r
CROSS JOIN (SELECT unnest(['table_change', 'trip_enrich', 'zone_revenue', 'payment_tips',
                           'zone_running_fare']) AS job_type) t
WHERE NOT EXISTS (SELECT 1 FROM job_runs j WHERE j.dag_id = r.dag_id AND j.run_id = r.run_id
                  AND j.job_type = t.job_type)
"""

_NEW_LOG_ROWS_SQL = f"""
SELECT run_id, job_type, batch_id, duration_seconds, total_dcu_hours FROM (
    {_LOG_ROW_SQL}, row_number() OVER (PARTITION BY split_part(name, '/', -1)
                                       ORDER BY create_time DESC, uuid DESC) AS rn
    FROM {_RECORDS_SQL}
    WHERE job_type IN {_ANALYTIC_SQL} AND name IS NOT NULL AND split_part(name, '/', -1) <> ''
) WHERE rn = 1
"""

RUN_LOG_UPSERT_SQL = f"""
WITH n AS ({_NEW_LOG_ROWS_SQL}), o AS ({RUN_LOG_DEDUPE_SQL})
SELECT * FROM n
UNION ALL
SELECT * FROM o WHERE batch_id NOT IN (SELECT batch_id FROM n)
"""

RUN_METRICS_INCREMENTAL_SQL = f"""
{_LOG_ROW_SQL}
FROM {_RECORDS_SQL}
WHERE job_type IN {_ANALYTIC_SQL} AND name IS NOT NULL AND split_part(name, '/', -1) <> ''
  AND split_part(name, '/', -1) NOT IN (SELECT batch_id FROM usage_log WHERE batch_id IS NOT NULL)
"""

JOB_STATE_SUMMARY_SQL = f"""
SELECT job_type, state, count(*) AS runs, count(*) / sum(count(*)) OVER (PARTITION BY job_type) AS share
FROM {_RECORDS_SQL} GROUP BY 1, 2
"""

FAILED_RUN_REASONS_SQL = f"""
SELECT job_type, state, CASE
        WHEN lower(state_message) LIKE '%executorlostfailure%' THEN 'executor_lost'
        WHEN lower(state_message) LIKE '%quota%' THEN 'quota'
        WHEN lower(state_message) LIKE '%cancelled%' THEN 'cancelled'
        WHEN state_message IS NULL THEN 'none' ELSE 'other' END AS reason,
       count(*) AS runs
FROM {_RECORDS_SQL} WHERE state IN ('FAILED', 'CANCELLED') GROUP BY 1, 2, 3
"""

USAGE_CONSISTENCY_CHECK_SQL = f"""
SELECT uuid, job_type, m AS milli_dcu_seconds, h AS total_dcu_hours, rel_diff FROM (
    SELECT uuid, job_type, runtime_info.approximate_usage.milli_dcu_seconds AS m, {_HOURS_SQL} AS h,
           CASE WHEN m / 3600000 = 0 AND h = 0 THEN 0.0
                ELSE abs(m / 3600000 - h) / greatest(m / 3600000, h) END AS rel_diff
    FROM {_RECORDS_SQL}
) WHERE m IS NOT NULL AND h IS NOT NULL AND rel_diff > 0.02
"""

RUNS_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', create_time) AS DATE) AS day, job_type, count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded
FROM {_RECORDS_SQL} GROUP BY 1, 2
"""

USAGE_LOG_RECONCILIATION_SQL = f"""
WITH r AS ({_LOG_ROW_SQL}, uuid FROM {_RECORDS_SQL} WHERE name IS NOT NULL AND split_part(name, '/', -1) <> '')
SELECT l.batch_id, l.duration_seconds AS log_duration_seconds, r.duration_seconds AS record_duration_seconds,
       l.total_dcu_hours AS log_total_dcu_hours, r.total_dcu_hours AS record_total_dcu_hours
FROM {_VALID_LOG_SQL} l JOIN r ON l.batch_id = r.batch_id
WHERE abs(l.duration_seconds - r.duration_seconds) > 1e-6 OR abs(l.total_dcu_hours - r.total_dcu_hours) > 1e-6
"""


TRIP_VOLUME_BY_RUN_DAY_SQL = f"""
WITH u AS (
    SELECT CAST(timezone('UTC', create_time) AS DATE) AS run_day, job_type, count(*) AS runs,
           avg(u) AS avg_usage_seconds
    FROM {_SUCCEEDED_SQL} WHERE job_type IN {_ANALYTIC_SQL} GROUP BY 1, 2
), d AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS n FROM trip_records
    WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
), s AS (
    SELECT u.*, coalesce((SELECT sum(n) FROM d WHERE d.day <= u.run_day), 0) AS table_trips FROM u
)
SELECT run_day, job_type, runs, avg_usage_seconds, CAST(table_trips AS BIGINT) AS table_trips,
       CASE WHEN table_trips > 0 THEN avg_usage_seconds / (table_trips / 1e6) END AS seconds_per_million_trips
FROM s
"""


# --- record and log derivations ---------------------------------------------


def distinct_records(runs: DataFrame) -> DataFrame:
    """One row per batch record; rows sharing a ``uuid`` are copies."""
    return runs.dropDuplicates(["uuid"])


def log_rows(runs: DataFrame, job_types=ANALYTIC_JOB_TYPES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usage-log rows of job records: batch id from the resource name (records
    without one are dropped) and both usage measures, 0.0 when missing."""
    rows = runs
    if job_types is not None:
        rows = rows.where(F.col("job_type").isin(list(job_types)))
    rows = rows.withColumn("batch_id", batch_id_from_name("name"))
    rows = rows.where(F.col("batch_id").isNotNull() & (F.col("batch_id") != ""))
    return rows.select(
        "run_id",
        "job_type",
        "batch_id",
        F.coalesce(usage_seconds("runtime_info"), F.lit(0.0)).alias("duration_seconds"),
        F.coalesce(usage_hours("runtime_info"), F.lit(0.0)).alias("total_dcu_hours"),
        *keep,
    )


def parse_log(log: DataFrame) -> DataFrame:
    """Type the text log and name why a line is rejected (null when valid).

    ``header`` for a repeated header line, ``bad_job_type`` for a job type
    outside the known set (shifted lines land here), ``bad_number`` when a
    measure is not a finite decimal.
    """
    dur = parse_measure(F.col("duration_seconds").cast("string"))
    hrs = parse_measure(F.col("total_dcu_hours").cast("string"))
    is_header = None
    for c in files.RUN_LOG_COLUMNS:
        cond = F.col(c).cast("string").eqNullSafe(F.lit(c))
        is_header = cond if is_header is None else is_header & cond
    reason = (
        F.when(is_header, F.lit("header"))
        .when(~F.coalesce(F.col("job_type").isin(ALL_JOB_TYPES), F.lit(False)), F.lit("bad_job_type"))
        .when(dur.isNull() | hrs.isNull(), F.lit("bad_number"))
    )
    return log.select(
        "run_id",
        "job_type",
        "batch_id",
        dur.alias("duration_seconds"),
        hrs.alias("total_dcu_hours"),
        reason.alias("reject_reason"),
    )


def valid_log_lines(log: DataFrame) -> DataFrame:
    """The usage-log lines that parse cleanly, typed, without the reject
    reason."""
    parsed = parse_log(log)
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def _pick_max(df: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (then by the other
    fields), as a struct ``max`` that reduces partially in each task."""
    rest = [f for f in fields if f not in order and f != key]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in order + rest])


def dedupe_log(log: DataFrame) -> DataFrame:
    """One valid line per batch: the greatest duration, then hours."""
    lines = valid_log_lines(log)
    picked = _pick_max(
        lines, "batch_id", ["duration_seconds", "total_dcu_hours", "run_id", "job_type"], files.RUN_LOG_COLUMNS
    )
    return picked.select(*files.RUN_LOG_COLUMNS)


def duration_trend(log: DataFrame, job_types=ANALYTIC_JOB_TYPES) -> DataFrame:
    """Logged duration by run number per analytic job, ordered by run number
    (nulls last) then batch id; the data behind the trend chart."""
    rows = log.where(F.col("job_type").isin(list(job_types))).select(
        "job_type",
        run_number("run_id").alias("run_number"),
        parse_measure("duration_seconds").alias("duration_seconds"),
        "batch_id",
    )
    return rows.orderBy(F.col("run_number").asc_nulls_last(), F.col("batch_id").asc_nulls_last()).select(
        "job_type", "run_number", "duration_seconds"
    )


def _succeeded_usage(runs: DataFrame) -> DataFrame:
    recs = distinct_records(runs).withColumn("usage_seconds", usage_seconds("runtime_info"))
    return recs.where((F.col("state") == "SUCCEEDED") & F.col("usage_seconds").isNotNull())


def cost_by_job_type(runs: DataFrame) -> DataFrame:
    """Per job type: distinct records, total usage seconds and total
    compute-unit hours (missing usage skipped, 0 when none)."""
    recs = distinct_records(runs)
    return recs.groupBy("job_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(usage_seconds("runtime_info")), F.lit(0.0)).alias("total_usage_seconds"),
        F.coalesce(F.sum(usage_hours("runtime_info")), F.lit(0.0)).alias("total_dcu_hours"),
    )


def duration_stats_by_job(runs: DataFrame) -> DataFrame:
    """Usage of successful runs per job type: count, min, mean, exact median
    and max, read from per-(job type, usage) counts so each job type is
    spread over many reducers."""
    stats = exact_percentiles(
        _succeeded_usage(runs), ["job_type"], "usage_seconds", {"median_seconds": 0.5}, count_name="runs",
        mean_name="avg_seconds", max_name="max_seconds", min_name="min_seconds",
    )
    return stats.select("job_type", "runs", "min_seconds", "avg_seconds", "median_seconds", "max_seconds")


def regressions(runs: DataFrame, factor: float = 1.5) -> DataFrame:
    """Records whose usage is at least ``factor`` times the previous record
    of the same job in the same workflow (by create time, then uuid)."""
    recs = _succeeded_usage(runs)
    w = Window.partitionBy("dag_id", "job_type").orderBy("create_time", "uuid")
    recs = recs.withColumn("prev_usage_seconds", F.lag("usage_seconds").over(w))
    hit = (F.col("prev_usage_seconds") > 0) & (F.col("usage_seconds") >= factor * F.col("prev_usage_seconds"))
    return recs.where(hit).select(
        "dag_id",
        "job_type",
        "uuid",
        "create_time",
        "usage_seconds",
        "prev_usage_seconds",
        safe_ratio("usage_seconds", "prev_usage_seconds").alias("ratio"),
    )


def improvement_trend(runs: DataFrame) -> DataFrame:
    """Weekly mean usage per job type relative to its first week."""
    weekly = (
        _succeeded_usage(runs)
        .groupBy("job_type", week_monday(utc_date("create_time")).alias("week"))
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("usage_seconds").alias("avg_seconds"))
    )
    first = F.first("avg_seconds").over(
        Window.partitionBy("job_type").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly.withColumn("ratio_to_first", safe_ratio(F.col("avg_seconds"), first))


def stability_by_month(runs: DataFrame) -> DataFrame:
    """Per job type and UTC month of successful runs: runs, mean and population
    deviation of usage seconds, and their ratio."""
    agg = (
        _succeeded_usage(runs)
        .groupBy("job_type", utc_month("create_time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("usage_seconds").alias("mean_seconds"),
            F.stddev_pop("usage_seconds").alias("sd_seconds"),
        )
    )
    return agg.withColumn(
        "cv", F.when(F.col("mean_seconds") != 0, F.col("sd_seconds") / F.col("mean_seconds"))
    )


def missing_jobs(runs: DataFrame, expected=ALL_JOB_TYPES) -> DataFrame:
    """(workflow, run, job type) triples with no record. The expected triples
    are each run repeated once per job type (an explode, not a join)."""
    present = runs.select("dag_id", "run_id", "job_type").distinct()
    candidates = runs.select("dag_id", "run_id").distinct().select(
        "dag_id", "run_id", F.explode(F.array(*[F.lit(t) for t in expected])).alias("missing_job_type")
    )
    cond = (
        (candidates["dag_id"] == present["dag_id"])
        & (candidates["run_id"] == present["run_id"])
        & (candidates["missing_job_type"] == present["job_type"])
    )
    return candidates.join(present, cond, "left_anti")


def latest_log_rows(runs: DataFrame) -> DataFrame:
    """One new log row per batch id: the record with the latest create time,
    then the greatest uuid."""
    rows = log_rows(distinct_records(runs), keep=("create_time", "uuid"))
    picked = _pick_max(rows, "batch_id", ["create_time", "uuid"], [*files.RUN_LOG_COLUMNS])
    return picked.select(*files.RUN_LOG_COLUMNS)


def upsert_log(runs: DataFrame, log: DataFrame) -> DataFrame:
    """The usage log merged with rows from job records: one row per batch id,
    the record's row where one exists, else the log's best line."""
    new = latest_log_rows(runs).withColumn("__prio", F.lit(1))
    old = dedupe_log(log).withColumn("__prio", F.lit(0))
    both = new.unionByName(old)
    picked = _pick_max(both, "batch_id", ["__prio"], [*files.RUN_LOG_COLUMNS])
    return picked.select(*files.RUN_LOG_COLUMNS)


def unlogged_rows(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Log rows of records whose batch id is not yet in the usage log."""
    rows = log_rows(distinct_records(runs))
    logged = log.select(F.col("batch_id").alias("__logged")).where(F.col("__logged").isNotNull()).distinct()
    return rows.join(logged, rows["batch_id"] == logged["__logged"], "left_anti")


def state_summary(runs: DataFrame) -> DataFrame:
    """Distinct records per (job type, state) and their share of the job type's
    records."""
    agg = distinct_records(runs).groupBy("job_type", "state").agg(F.count(F.lit(1)).alias("runs"))
    return agg.withColumn("share", F.col("runs") / F.sum("runs").over(Window.partitionBy("job_type")))


def failure_reason() -> Column:
    """Cause named in a failed or cancelled record's message: executor_lost,
    quota, cancelled, none (no message) or other."""
    msg = F.lower(F.col("state_message"))
    return (
        F.when(msg.contains("executorlostfailure"), F.lit("executor_lost"))
        .when(msg.contains("quota"), F.lit("quota"))
        .when(msg.contains("cancelled"), F.lit("cancelled"))
        .when(F.col("state_message").isNull(), F.lit("none"))
        .otherwise(F.lit("other"))
    )


def failed_reasons(runs: DataFrame) -> DataFrame:
    """Distinct failed and cancelled records per (job type, state, cause)."""
    recs = distinct_records(runs).where(F.col("state").isin("FAILED", "CANCELLED"))
    return recs.groupBy("job_type", "state", failure_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("runs")
    )


def usage_consistency(runs: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Records whose two usage measures (milli-seconds and hours) differ by
    more than ``tolerance`` relative to the larger."""
    recs = distinct_records(runs).select(
        "uuid",
        "job_type",
        milli_dcu_seconds("runtime_info").alias("milli_dcu_seconds"),
        usage_hours("runtime_info").alias("total_dcu_hours"),
    )
    recs = recs.where(F.col("milli_dcu_seconds").isNotNull() & F.col("total_dcu_hours").isNotNull())
    h1 = F.col("milli_dcu_seconds") / 3_600_000.0
    h2 = F.col("total_dcu_hours")
    rel = F.when((h1 == 0) & (h2 == 0), F.lit(0.0)).otherwise(safe_ratio(F.abs(h1 - h2), F.greatest(h1, h2)))
    return recs.withColumn("rel_diff", rel).where(F.col("rel_diff") > tolerance)


def runs_per_day(runs: DataFrame) -> DataFrame:
    """Distinct records and successful records per UTC submission day and job
    type."""
    return (
        distinct_records(runs)
        .groupBy(utc_date("create_time").alias("day"), "job_type")
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"))
    )


def log_reconciliation(runs: DataFrame, log: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Valid log lines paired with every record of the same batch id whose
    measures differ. The join is on batch id; adaptive execution splits a
    batch id that repeats in many log lines."""
    lines = valid_log_lines(log)
    recs = log_rows(distinct_records(runs), job_types=None).select(
        F.col("batch_id").alias("__rb"),
        F.col("duration_seconds").alias("record_duration_seconds"),
        F.col("total_dcu_hours").alias("record_total_dcu_hours"),
    )
    pairs = lines.join(recs, lines["batch_id"] == recs["__rb"], "inner")
    differs = (F.abs(F.col("duration_seconds") - F.col("record_duration_seconds")) > tolerance) | (
        F.abs(F.col("total_dcu_hours") - F.col("record_total_dcu_hours")) > tolerance
    )
    return pairs.where(differs).select(
        "batch_id",
        F.col("duration_seconds").alias("log_duration_seconds"),
        "record_duration_seconds",
        F.col("total_dcu_hours").alias("log_total_dcu_hours"),
        "record_total_dcu_hours",
    )


def trip_volume_by_run_day(runs: DataFrame, trips: DataFrame) -> DataFrame:
    """Usage of each analytic job type per run day next to the number of
    trips with a pickup on or before that day (the table's size then).

    Trips are reduced to daily counts first; the cumulative count runs over
    the (calendar-bounded) daily series, and only then meets the job runs.
    """
    usage = (
        _succeeded_usage(runs)
        .where(F.col("job_type").isin(ANALYTIC_JOB_TYPES))
        .groupBy(utc_date("create_time").alias("run_day"), "job_type")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("usage_seconds").alias("avg_usage_seconds"))
    )
    daily = (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(F.to_date("tpep_pickup_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("is_run_day", F.lit(False))
    )
    # Run days join the daily series as zero-trip markers; one cumulative sum
    # over the merged series (one row per calendar day) sizes every run day.
    markers = usage.select(F.col("run_day").alias("day")).distinct().select(
        "day", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_run_day")
    )
    upto = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sized = (
        daily.unionByName(markers)
        .withColumn("table_trips", F.sum("n").over(upto))
        .where(F.col("is_run_day"))
        .select(F.col("day").alias("run_day"), "table_trips")
    )
    out = usage.join(sized, "run_day", "left")
    return out.withColumn(
        "seconds_per_million_trips",
        F.when(F.col("table_trips") > 0, F.col("avg_usage_seconds") / (F.col("table_trips") / 1e6)),
    ).select("run_day", "job_type", "runs", "avg_usage_seconds", "table_trips", "seconds_per_million_trips")


# --- runners -------------------------------------------------------------------


def run_run_metrics(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the log rows of the analytic job records to the CSV usage log
    (created when absent) and return the appended rows."""
    rows = log_rows(files.job_runs(spark, tables_dir))
    staging = scratch_path(spark, "run_metrics_rows")
    rows.write.parquet(staging)
    staged = spark.read.parquet(staging)
    files.append_run_log(staged, log_path or scratch_path(spark, "usage_log"))
    return staged


def run_job_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the usage log from ``tables_dir`` and compute
    :func:`duration_trend`."""
    return duration_trend(files.usage_log(spark, tables_dir))


def run_run_log_parse(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Write valid lines to a typed log table and rejected lines to a
    quarantine table; return both read back."""
    db = database_for(spark, database, "run_log_parse")
    parsed = parse_log(files.usage_log(spark, tables_dir))
    parsed.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").format(
        "parquet"
    ).saveAsTable(f"{db}.usage_log")
    parsed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").format("parquet").saveAsTable(
        f"{db}.usage_log_quarantine"
    )
    valid = spark.table(f"{db}.usage_log").withColumn("reject_reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.table(f"{db}.usage_log_quarantine"))


def run_run_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the usage log from ``tables_dir`` and compute :func:`dedupe_log`."""
    return dedupe_log(files.usage_log(spark, tables_dir))


def run_run_cost_by_job_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`cost_by_job_type`."""
    return cost_by_job_type(files.job_runs(spark, tables_dir))


def run_run_duration_stats_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`duration_stats_by_job`."""
    return duration_stats_by_job(files.job_runs(spark, tables_dir))


def run_run_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`regressions`."""
    return regressions(files.job_runs(spark, tables_dir))


def run_run_improvement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`improvement_trend`."""
    return improvement_trend(files.job_runs(spark, tables_dir))


def run_run_stability_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`stability_by_month`."""
    return stability_by_month(files.job_runs(spark, tables_dir))


def run_missing_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`missing_jobs`."""
    return missing_jobs(files.job_runs(spark, tables_dir))


def upsert_log_table(spark: SparkSession, log_table: str, runs: DataFrame) -> None:
    """Merge record usage into a usage-log table and rewrite it atomically:
    the merged rows are written to new files and the table switches to them
    in one catalog update. Lines of other batches are kept; running it again
    with the same records changes nothing."""
    merged = upsert_log(runs, spark.table(log_table))
    tt.replace_rows(spark, log_table, merged)


def run_run_log_upsert(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the usage log into a typed log table (measures that do not parse
    become null), merge the job records' usage into it, and return the
    table read back."""
    db = database_for(spark, database, "run_log_upsert")
    table = f"{db}.usage_log"
    typed = parse_log(files.usage_log(spark, tables_dir)).drop("reject_reason")
    typed.write.mode("overwrite").format("parquet").saveAsTable(table)
    upsert_log_table(spark, table, files.job_runs(spark, tables_dir))
    return tt.read_table(spark, table).select(*files.RUN_LOG_COLUMNS)


def run_run_metrics_incremental(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append only records whose batch id the log lacks, and return them.

    Without ``log_path`` a copy of the given usage log is started first. The
    new rows are staged before the append, so the returned rows do not
    change when the log grows.
    """
    log_text = files.usage_log(spark, tables_dir)
    if log_path is None:
        log_path = scratch_path(spark, "usage_log")
        files.append_run_log(log_text, log_path)
    current = files.read_run_log(spark, log_path, typed=False)
    new = unlogged_rows(files.job_runs(spark, tables_dir), current)
    staging = scratch_path(spark, "run_metrics_incremental_rows")
    new.write.parquet(staging)
    staged = spark.read.parquet(staging)
    files.append_run_log(staged, log_path)
    return staged


def run_job_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`state_summary`."""
    return state_summary(files.job_runs(spark, tables_dir))


def run_failed_run_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`failed_reasons`."""
    return failed_reasons(files.job_runs(spark, tables_dir))


def run_usage_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`usage_consistency`."""
    return usage_consistency(files.job_runs(spark, tables_dir))


def run_runs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`runs_per_day`."""
    return runs_per_day(files.job_runs(spark, tables_dir))


def run_usage_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records and the usage log from ``tables_dir`` and compute
    :func:`log_reconciliation`."""
    return log_reconciliation(files.job_runs(spark, tables_dir), files.usage_log(spark, tables_dir))


def run_trip_volume_by_run_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records and trips from ``tables_dir`` and compute
    :func:`trip_volume_by_run_day`."""
    return trip_volume_by_run_day(files.job_runs(spark, tables_dir), files.trip_records(spark, tables_dir))
