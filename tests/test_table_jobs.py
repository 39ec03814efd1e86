import pytest
from meterline.plans import table_jobs as tj


def test_partition_file_stats_before_and_after_compaction(spark, sf0001):
    from oracle import duckdb_rows

    stats = tj.run_partition_file_stats(spark, sf0001).collect()
    _, months = duckdb_rows(
        sf0001, "SELECT strftime(tpep_pickup_datetime, '%Y-%m'), count(*) FROM trip_records GROUP BY 1"
    )
    want = dict(months)
    for stage in ("loaded", "compacted"):
        rows = {r.month: r for r in stats if r.stage == stage}
        assert {m: r.rows for m, r in rows.items()} == want
        assert all(r.files >= 1 and r.bytes > 0 for r in rows.values())
    loaded = {r.month: r.files for r in stats if r.stage == "loaded"}
    compacted = {r.month: r.files for r in stats if r.stage == "compacted"}
    assert all(compacted[m] <= loaded[m] for m in loaded)
