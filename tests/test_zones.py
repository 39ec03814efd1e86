import pytest

from meterline.plans import zones as z
from oracle import assert_same_rows

CASES = [
    (z.run_zone_lookup_clean, z.ZONE_LOOKUP_CLEAN_SQL),
    (z.run_zone_key_conflicts, z.ZONE_KEY_CONFLICTS_SQL),
    (z.run_unmatched_pickup_zones, z.UNMATCHED_PICKUP_ZONES_SQL),
    (z.run_enrich_pickup_dropoff, z.ENRICH_PICKUP_DROPOFF_SQL),
    (z.run_borough_flow_matrix, z.BOROUGH_FLOW_MATRIX_SQL),
    (z.run_revenue_by_borough_month, z.REVENUE_BY_BOROUGH_MONTH_SQL),
    (z.run_revenue_rollup, z.REVENUE_ROLLUP_SQL),
    (z.run_zones_without_pickups, z.ZONES_WITHOUT_PICKUPS_SQL),
    (z.run_top_zones_by_revenue, z.TOP_ZONES_BY_REVENUE_SQL),
    (z.run_zone_revenue_share, z.ZONE_REVENUE_SHARE_SQL),
    (z.run_borough_month_share_change, z.BOROUGH_MONTH_SHARE_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_job_matches_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) >= 0
