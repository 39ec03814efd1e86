"""When the usage of a scheduled job moved to another level and stayed there."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import usage_seconds, utc_date
from meterline.operators.levels import level_changes
from meterline.plans.runs import ANALYTIC_JOB_TYPES, distinct_records
from meterline.sources import files

_CHANGES = "changed_on date, days_before long, usage_before double, days_after long, usage_after double"


def usage_change_points(runs: DataFrame, series: tuple[str, ...] = ("job_type",), job_types=ANALYTIC_JOB_TYPES) -> DataFrame:
    """Each lasting change in the usage of the analytic jobs.

    ``series`` are the text columns whose values each have a series of their
    own; with ``("dag_id", "job_type")`` every workflow is judged apart, which
    needs larger changes. Successful runs are reduced to their typical usage
    per day (the geometric mean of the seconds, so that levels compare as
    ratios), and each series of days is cut where its level changes. One row
    per change: the first day of the new level, and the number of days with
    runs and the typical usage of the levels before and after it. Runs without
    usage do not count, and a steady series has no row.
    """
    used = distinct_records(runs).where((F.col("state") == "SUCCEEDED") & F.col("job_type").isin(list(job_types)) & (usage_seconds() > 0))
    daily = used.groupBy(*series, utc_date("create_time").alias("day")).agg(F.avg(F.log(usage_seconds())).alias("level"))

    def changes(key: tuple, days: pa.Table) -> pa.Table:  # one row per day
        days = days.sort_by("day")
        levels = days.column("level").to_numpy()
        cuts = level_changes(levels)
        edges = [0, *cuts, len(levels)]
        usage, lengths = [float(np.exp(levels[start:end].mean())) for start, end in pairwise(edges)], np.diff(edges)
        return pa.table({name: pa.array([value.as_py()] * len(cuts), pa.string()) for name, value in zip(series, key, strict=True)} | {
            "changed_on": days.column("day").take(pa.array(cuts, pa.int64())), "days_before": pa.array(lengths[:-1]), "usage_before": pa.array(usage[:-1], pa.float64()),
            "days_after": pa.array(lengths[1:]), "usage_after": pa.array(usage[1:], pa.float64()),
        })

    return daily.groupBy(*series).applyInArrow(changes, ", ".join(f"{name} string" for name in series) + ", " + _CHANGES)


def run_usage_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the job records from ``tables_dir`` and find the changes of each
    analytic job over all workflows."""
    return usage_change_points(files.job_runs(spark, tables_dir))
