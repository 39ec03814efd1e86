import pytest

from meterline.plans import run_sizes, run_timeline
from meterline.plans import runs as r
from oracle import assert_same_rows

CASES = [
    (r.run_run_metrics, r.RUN_METRICS_SQL),
    (r.run_run_log_parse, r.RUN_LOG_PARSE_SQL),
    (r.run_run_log_dedupe, r.RUN_LOG_DEDUPE_SQL),
    (r.run_run_cost_by_job_type, r.RUN_COST_BY_JOB_TYPE_SQL),
    (r.run_run_duration_stats_by_job, r.RUN_DURATION_STATS_BY_JOB_SQL),
    (r.run_run_regressions, r.RUN_REGRESSIONS_SQL),
    (r.run_run_improvement_trend, r.RUN_IMPROVEMENT_TREND_SQL),
    (r.run_run_stability_by_month, r.RUN_STABILITY_BY_MONTH_SQL),
    (r.run_missing_job_runs, r.MISSING_JOB_RUNS_SQL),
    (r.run_run_log_upsert, r.RUN_LOG_UPSERT_SQL),
    (r.run_run_metrics_incremental, r.RUN_METRICS_INCREMENTAL_SQL),
    (r.run_job_state_summary, r.JOB_STATE_SUMMARY_SQL),
    (r.run_failed_run_reasons, r.FAILED_RUN_REASONS_SQL),
    (r.run_usage_consistency_check, r.USAGE_CONSISTENCY_CHECK_SQL),
    (r.run_runs_per_day, r.RUNS_PER_DAY_SQL),
    (r.run_usage_log_reconciliation, r.USAGE_LOG_RECONCILIATION_SQL),
    (r.run_job_duration_trend, r.JOB_DURATION_TREND_SQL),
    (r.run_trip_volume_by_run_day, r.TRIP_VOLUME_BY_RUN_DAY_SQL),
    (run_sizes.run_run_usage_per_trip, run_sizes.RUN_USAGE_PER_TRIP_SQL),
    (run_sizes.run_usage_trend_at_equal_size, run_sizes.USAGE_TREND_AT_EQUAL_SIZE_SQL),
    (run_timeline.run_workflow_run_timeline, run_timeline.WORKFLOW_RUN_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_job_matches_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) >= 0


def test_upsert_twice_changes_nothing(spark, sf001):
    from meterline.session import fresh_database
    from oracle import same_rows

    db = fresh_database(spark, "upsert_twice")
    first = r.run_run_log_upsert(spark, sf001, database=db)
    once = [tuple(x) for x in first.collect()]
    r.upsert_log_table(spark, f"{db}.usage_log", r.files.job_runs(spark, sf001))
    twice = [tuple(x) for x in r.tt.read_table(spark, f"{db}.usage_log").select(*r.files.RUN_LOG_COLUMNS).collect()]
    assert same_rows(once, twice)


def test_incremental_second_run_appends_nothing(spark, sf001):
    from meterline.session import scratch_path

    log = scratch_path(spark, "incremental_log")
    r.files.append_run_log(r.files.usage_log(spark, sf001), log)
    first = r.run_run_metrics_incremental(spark, sf001, log_path=log).count()
    lines = r.files.read_run_log(spark, log, typed=False).count()
    second = r.run_run_metrics_incremental(spark, sf001, log_path=log).count()
    assert first > 0 and second == 0
    assert r.files.read_run_log(spark, log, typed=False).count() == lines


def test_usage_trend_agrees_with_numpy(spark):
    import datetime as dt

    import numpy as np

    chance = np.random.default_rng(3)
    days, trips = chance.uniform(0, 60, 40), chance.integers(1, 9, 40) * 1_000_000
    usage = 50 - 0.4 * days + 12 * trips / 1e6 + chance.normal(0, 2, 40)
    first = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    state = "SUCCEEDED"
    # Besides the planted job: one with a table that never changes, and one with two runs.
    rows = [(f"a{i}", "d", "trip_enrich", state, day, seconds, size) for i, (day, seconds, size) in enumerate(zip(days.tolist(), usage.tolist(), trips.tolist()))]
    rows += [(f"b{i}", "d", "zone_revenue", state, float(i), 5.0 + i, 2_000_000) for i in range(9)] + [(f"c{i}", "d", "payment_tips", state, float(i), 5.0, i) for i in range(2)]
    runs = spark.createDataFrame(
        [(uuid, uuid, uuid, job, state, first + dt.timedelta(days=day), ((int(round(seconds * 1000)),), None)) for uuid, _, job, state, day, seconds, _ in rows],
        "uuid string, dag_id string, run_id string, job_type string, state string, create_time timestamp, "
        "runtime_info struct<approximate_usage: struct<milli_dcu_seconds: bigint>, usage_metrics: struct<total_dcu_hours: double>>",
    )
    tables = spark.createDataFrame(
        [(i, row[0], first - dt.timedelta(days=1), "create", [("2023-01", row[6])]) for i, row in enumerate(rows)],
        "snapshot_id long, dag_id string, committed_at timestamp, operation string, partitions array<struct<month: string, trips: bigint>>",
    )
    found = {row.job_type: row for row in run_sizes.usage_trend_at_equal_size(runs, tables).collect()}
    design = np.stack([np.ones(40), days - days.min(), trips / 1e6], axis=1)
    expected = np.linalg.lstsq(design, np.round(usage, 3), rcond=None)[0]
    assert found["trip_enrich"][2:] == pytest.approx(expected.tolist(), rel=1e-6)
    assert found["zone_revenue"][1:] == (9, None, None, None) and found["payment_tips"][1:] == (2, None, None, None)
