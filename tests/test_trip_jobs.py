import pytest

from meterline.plans import trip_jobs
from oracle import assert_same_rows

CASES = [
    (trip_jobs.run_enrich_pickup_borough, trip_jobs.ENRICH_PICKUP_BOROUGH_SQL),
    (trip_jobs.run_revenue_by_zone_payment, trip_jobs.REVENUE_BY_ZONE_PAYMENT_SQL),
    (trip_jobs.run_tips_by_payment, trip_jobs.TIPS_BY_PAYMENT_SQL),
    (trip_jobs.run_running_fare_by_zone, trip_jobs.RUNNING_FARE_BY_ZONE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) >= 0
