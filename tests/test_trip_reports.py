import math
import pytest

from meterline.plans import trip_reports as r
from oracle import assert_same_rows, duckdb_rows

CASES = [
    (r.run_hour_weekday_profile, r.HOUR_WEEKDAY_PROFILE_SQL),
    (r.run_trip_duration_stats, r.TRIP_DURATION_STATS_SQL),
    (r.run_avg_speed_by_hour, r.AVG_SPEED_BY_HOUR_SQL),
    (r.run_fare_per_mile_by_ratecode, r.FARE_PER_MILE_BY_RATECODE_SQL),
    (r.run_tip_rate_by_payment, r.TIP_RATE_BY_PAYMENT_SQL),
    (r.run_tip_percentiles_by_zone, r.TIP_PERCENTILES_BY_ZONE_SQL),
    (r.run_top_routes, r.TOP_ROUTES_SQL),
    (r.run_airport_trip_share, r.AIRPORT_TRIP_SHARE_SQL),
    (r.run_vendor_monthly_summary, r.VENDOR_MONTHLY_SUMMARY_SQL),
    (r.run_passenger_count_distribution, r.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (r.run_store_and_forward_share, r.STORE_AND_FORWARD_SHARE_SQL),
    (r.run_distance_histogram, r.DISTANCE_HISTOGRAM_SQL),
    (r.run_payment_share_by_month, r.PAYMENT_SHARE_BY_MONTH_SQL),
    (r.run_payment_mix_pivot, r.PAYMENT_MIX_PIVOT_SQL),
    (r.run_route_pair_returns, r.ROUTE_PAIR_RETURNS_SQL),
    (r.run_monthly_zone_rank_change, r.MONTHLY_ZONE_RANK_CHANGE_SQL),
    (r.run_zone_pair_fare_matrix, r.ZONE_PAIR_FARE_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) >= 0


def test_approx_fare_quantiles_rank_band(spark, sf001):
    """Each reported quantile must be a fare whose rank is within 1% of the target."""
    got = {row.PULocationID: row for row in r.run_approx_fare_quantiles_by_zone(spark, sf001).collect()}
    _, fares = duckdb_rows(
        sf001,
        "SELECT PULocationID, list(fare_amount ORDER BY fare_amount) FROM trip_records "
        "WHERE fare_amount IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(fares)
    for zone, values in fares:
        row = got[zone]
        n = len(values)
        assert row.trips == n
        for q, v in ((50, row.q50), (90, row.q90), (99, row.q99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (zone, q, v)
            target = q / 100 * n
            # For small zones the 1% band may hold no whole rank; then the
            # nearest reachable rank, ceil(target), is the exact answer.
            band = max(0.01 * n, math.ceil(target) - target)
            assert min(abs(k - target) for k in ranks) <= band + 1e-9, (zone, q, v)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {row.month: row.distinct_estimate for row in r.run_approx_distinct_route_hours(spark, sf001).collect()}
    _, exact = duckdb_rows(
        sf001,
        "SELECT strftime(tpep_pickup_datetime, '%Y-%m'), count(DISTINCT (PULocationID, DOLocationID, "
        "date_trunc('hour', tpep_pickup_datetime))) FROM trip_records "
        "WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_heavy_hitters_band(spark, sf001):
    """Every pair with share >= 0.001 is present, none below 0.0009, and each
    estimate is within 0.0001 of the true share."""
    rows = r.run_heavy_hitter_routes_approx(spark, sf001).collect()
    got = {(x.PULocationID, x.DOLocationID): x.share_estimate for x in rows}
    assert len(got) == len(rows)
    _, exact = duckdb_rows(
        sf001,
        "SELECT PULocationID, DOLocationID, count(*) / (SELECT count(*) FROM trip_records) "
        "FROM trip_records GROUP BY 1, 2",
    )
    share = {(a, b): s for a, b, s in exact}
    for pair, s in share.items():
        if s >= 0.001:
            assert pair in got, pair
    for pair, est in got.items():
        assert share[pair] >= 0.0009, pair
        assert abs(est - share[pair]) <= 0.0001, pair
