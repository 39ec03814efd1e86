"""Physical plan shapes that the jobs rely on to scale."""

import pytest

from meterline.operators.differences import row_differences
from meterline.plans import  trip_jobs, trip_reports
from meterline.sources import files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return files.trip_records(spark, sf001), files.zone_lookup(spark, sf001)


def test_heavy_hitters_is_one_pass(tables):
    plan = _plan(trip_reports.heavy_hitter_routes(tables[0]))
    assert plan.count("trip_records.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_running_total_scans_at_most_twice_without_python(tables):
    plan = _plan(trip_jobs.running_fare_by_zone(tables[0]))
    assert plan.count("trip_records.parquet") <= 2
    assert "Python" not in plan


def test_sketches_merge_in_two_levels(tables):
    trips = tables[0]
    for df in (trip_reports.approx_fare_quantiles_by_zone(trips), trip_reports.approx_distinct_route_hours(trips)):
        plan = _plan(df)
        assert plan.count("trip_records.parquet") == 1
        assert plan.count("Exchange hashpartitioning") == 2


def test_running_sums_send_each_trip_once_by_day(tables):
    """Trips go to the task of their zone and day, and no exchange deals them by second."""
    plan = _plan(trip_jobs.running_fare_by_zone(tables[0])).splitlines()
    exchanges = [line for line in plan if "Exchange hashpartitioning" in line]
    assert exchanges and not any("tpep_pickup_datetime" in line.split("plan_id")[0] for line in exchanges)


def test_states_are_compared_by_block_before_rows_are_sent(tables):
    trips = tables[0]
    plan = _plan(row_differences(trips, trips.where("source_batch <> '2023-01'"), blocks=["source_batch"]))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
