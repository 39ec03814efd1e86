"""How long whole workflow runs take, from their jobs' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import seconds_between
from meterline.plans.runs import distinct_records
from meterline.sources import files

WORKFLOW_RUN_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT uuid, dag_id, run_id, job_type, create_time, state_time FROM job_runs)
SELECT dag_id, run_id, count(*) AS jobs, min(create_time) AS started_at,
       CASE WHEN count(state_time) = count(*) THEN max(state_time) END AS finished_at,
       CASE WHEN count(state_time) = count(*) THEN epoch_us(max(state_time)) - epoch_us(min(create_time)) END / 1e6 AS elapsed_seconds,
       CASE WHEN count(state_time) = count(*) THEN first(job_type ORDER BY state_time DESC, job_type) END AS last_job_type
FROM r GROUP BY dag_id, run_id
"""


def workflow_run_timeline(runs: DataFrame) -> DataFrame:
    """First submission, last finish and the job that finished last, per
    workflow run.

    While a job has not finished, neither has its run: ``finished_at``,
    ``elapsed_seconds`` and ``last_job_type`` are null. Of jobs that finish at
    the same time, the first by name counts as the last.
    """
    run = ["dag_id", "run_id"]
    by_finish = distinct_records(runs).groupBy(*run, "state_time").agg(
        F.count("*").alias("jobs"), F.min("create_time").alias("started_at"), F.min("job_type").alias("job_type")
    )
    found = by_finish.groupBy(*run).agg(
        F.sum("jobs").alias("jobs"),
        F.min("started_at").alias("started_at"),
        F.when(~F.bool_or(F.col("state_time").isNull()), F.max(F.struct("state_time", "job_type"))).alias("last"),
    )
    return found.select(
        *run, "jobs", "started_at", F.col("last.state_time").alias("finished_at"),
        seconds_between("started_at", F.col("last.state_time")).alias("elapsed_seconds"), F.col("last.job_type").alias("last_job_type"),
    )


def run_workflow_run_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and compute
    :func:`workflow_run_timeline`."""
    return workflow_run_timeline(files.job_runs(spark, tables_dir))
