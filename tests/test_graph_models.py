import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from meterline.models import demand
from meterline.plans import daily
from meterline.plans.graph import run_zone_flow_pagerank
from oracle import assert_same_rows, duckdb_rows


def _numpy_pagerank(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        nr = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(nr - r).max() < 1e-15:
            r = nr
            break
        r = nr
    return {v: r[i] for v, i in idx.items()}


def test_pagerank_matches_power_iteration(spark, sf0001):
    got = {row.zone_id: row.rank for row in run_zone_flow_pagerank(spark, sf0001).collect()}
    _, nodes = duckdb_rows(
        sf0001,
        "SELECT DISTINCT z FROM (SELECT PULocationID z FROM trip_records UNION ALL "
        "SELECT DOLocationID FROM trip_records) WHERE z IS NOT NULL",
    )
    _, edges = duckdb_rows(
        sf0001,
        "SELECT PULocationID, DOLocationID, count(*) FROM trip_records "
        "WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2",
    )
    want = _numpy_pagerank([n for (n,) in nodes], edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for z, r in want.items():
        assert abs(got[z] - r) <= 1e-6 * r, (z, got[z], r)


def test_demand_clusters_cover_every_zone(spark, sf0001):
    out = demand.run_zone_demand_clusters(spark, sf0001)
    rows = out.collect()
    _, zones = duckdb_rows(
        sf0001,
        "SELECT count(DISTINCT PULocationID) FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL",
    )
    assert len(rows) == zones[0][0]
    assert {r.cluster for r in rows} <= set(range(5))
    assert all(0 <= r.peak_hour <= 23 for r in rows)


def test_forecast_matches_duckdb(spark, sf0001):
    assert assert_same_rows(demand.run_hourly_demand_forecast(spark, sf0001), sf0001, demand.HOURLY_DEMAND_FORECAST_SQL) > 0


def test_forecast_covers_quiet_hours_and_ignores_misdated_trips(spark):
    """Zone 1 is busy at 9 on six days, then quiet on the last day of the
    month; one of its trips is dated two months later."""
    times = [dt.datetime(2023, 1, day, 9, 5) for day in range(25, 31)] + [dt.datetime(2023, 1, 31, 20), dt.datetime(2023, 3, 9)]
    trips = spark.createDataFrame(
        [(1, t, "2023-01") for t in times], "PULocationID long, tpep_pickup_datetime timestamp_ntz, source_batch string"
    )
    rows = {(r.forecast_day, r.hour): r for r in demand.hourly_demand_forecast(trips).collect()}
    next_day = {hour: r for (day, hour), r in rows.items() if day == dt.date(2023, 2, 1)}
    assert sorted(next_day) == list(range(24))
    assert next_day[9].forecast_trips == 6 / 7 and next_day[20].forecast_trips == 1 / 7 and next_day[3].forecast_trips == 0
    assert all(r.actual_trips is None and r.abs_error is None for r in next_day.values())
    assert rows[dt.date(2023, 1, 31), 9].actual_trips == 0
    assert max(day for day, _ in rows) == dt.date(2023, 2, 1)


def test_daily_batch_run_writes_every_job_each_day(spark, sf0001):
    from meterline.plans import trip_jobs

    report = daily.run_daily_batch_run(spark, sf0001).collect()
    assert len(report) == 4 * len(daily.ANALYTIC_JOBS)
    assert all(r.rows_written > 0 for r in report)
    folders = {(r.run_date.day, r.job_type): r.output_path for r in report}
    month = "strftime(tpep_pickup_datetime, '%Y-%m')"
    # Day 1 sees only the first batch; day 4 every batch except month 2023-01.
    day1 = trip_jobs.REVENUE_BY_ZONE_PAYMENT_SQL.replace(
        "FROM trip_records", "FROM trip_records WHERE source_batch = '2023-01'"
    )
    day4 = trip_jobs.REVENUE_BY_ZONE_PAYMENT_SQL.replace(
        "FROM trip_records", f"FROM trip_records WHERE {month} IS DISTINCT FROM '2023-01'"
    )
    assert_same_rows(spark.read.parquet(folders[(1, "zone_revenue")]), sf0001, day1)
    assert_same_rows(spark.read.parquet(folders[(4, "zone_revenue")]), sf0001, day4)


def test_demand_clusters_are_repeatable(spark, sf0001):
    first = sorted(tuple(r) for r in demand.run_zone_demand_clusters(spark, sf0001).collect())
    second = sorted(tuple(r) for r in demand.run_zone_demand_clusters(spark, sf0001).collect())
    assert first == second


def test_daily_batch_run_logs_each_days_records(spark, sf0001):
    from meterline.plans import runs
    from meterline.session import scratch_path

    log = scratch_path(spark, "daily_log")
    daily.daily_batch_run(spark, sf0001, log_path=log).collect()
    sql = runs.RUN_METRICS_SQL + (
        " AND TRY_CAST(regexp_extract(run_id, '([0-9]+)$', 1) AS BIGINT) BETWEEN 1 AND 4"
    )
    assert_same_rows(runs.files.read_run_log(spark, log), sf0001, sql)
