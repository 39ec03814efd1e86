"""Laws the reports must keep on any input."""

import pytest
from pyspark.sql import functions as F

from meterline.plans import trip_jobs, trip_reports, zones
from meterline.sources import files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    trips = files.trip_records(spark, folder)
    return trips, files.zone_lookup(spark, folder), trips.count()


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_group_counts_add_up(tables):
    trips, lookup, n = tables
    assert _total(trip_jobs.revenue_by_zone_payment(trips), "trip_count") == n
    assert _total(trip_jobs.tips_by_payment(trips), "trip_count") == n
    assert _total(zones.borough_flow_matrix(trips, lookup), "trip_count") == n
    assert _total(trip_reports.payment_mix_pivot(trips), "total") == n


def test_every_rollup_level_covers_all_trips(tables):
    trips, lookup, n = tables
    levels = zones.revenue_rollup(trips, lookup).groupBy("level").agg(F.sum("trip_count").alias("n")).collect()
    assert {r.level: r.n for r in levels} == {0: n, 1: n, 2: n, 3: n}


def test_shares_of_a_month_sum_to_one(tables):
    trips, _, _ = tables
    for report in (trip_reports.payment_share_by_month, trip_reports.passenger_count_distribution):
        sums = report(trips).groupBy("month").agg(F.sum("share").alias("s")).collect()
        assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_last_running_total_is_the_zone_fare_sum(tables):
    trips, _, _ = tables
    running = trip_jobs.running_fare_by_zone(trips)
    last = running.groupBy("PULocationID").agg(
        F.max_by("running_total_fare", F.struct(F.col("tpep_pickup_datetime").isNotNull(), "tpep_pickup_datetime")).alias("last")
    )
    sums = trips.groupBy("PULocationID").agg(
        (F.sum(F.round(F.col("fare_amount") * 100)) / 100).alias("s")
    )
    joined = last.join(sums, last["PULocationID"].eqNullSafe(sums["PULocationID"])).collect()
    assert joined
    for r in joined:
        assert (r.last is None and r.s is None) or abs(r.last - r.s) < 1e-6
