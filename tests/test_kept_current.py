"""Results kept current against results computed anew, after each table change."""

import pytest
from pyspark.sql import functions as F

from meterline.plans import kept_current as kc
from meterline.plans import trip_jobs
from meterline.plans.table_jobs import monthly_batch
from meterline.session import fresh_database
from meterline.sources import files
from meterline.sources import trip_table as tt
from oracle import assert_same_rows, same_rows


def _changes(spark, trips, table):
    """Change the table in every way it can change, stopping after each."""
    tt.create_or_replace(monthly_batch(trips, "2023-01"), table)
    yield "create"
    tt.append_batch(spark, monthly_batch(trips, "2023-02"), table)
    yield "append"
    yield "nothing"
    tt.retire_month(spark, table, "2023-01")
    yield "retire"
    tt.reload_month(spark, table, monthly_batch(trips, "2023-02").limit(50), "2023-02")
    yield "reload"
    tt.append_batch(spark, monthly_batch(trips, "2023-01").withColumn("fare_amount", F.lit(None).cast("double")), table)
    yield "append late rows"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_results_follow_the_table(spark, data_root, folder):
    name = fresh_database(spark, "kept_current")
    table = f"{name}.trips"
    for change in _changes(spark, files.trip_records(spark, f"{data_root}/{folder}"), table):
        current = tt.read_table(spark, table)
        revenue = kc.revenue_kept_current(spark, table, f"{name}.revenue").collect()
        assert same_rows(revenue, trip_jobs.revenue_by_zone_payment(current).collect()), change
        fares = kc.running_fares_kept_current(spark, table, f"{name}.fares").collect()
        assert same_rows(fares, trip_jobs.running_fare_by_zone(current).collect()), change


def test_only_changed_months_are_computed(spark, sf0001):
    name = fresh_database(spark, "kept_months")
    table, kept = f"{name}.trips", f"{name}.counts"

    def count(trips):
        return trips.groupBy("month").agg(F.count("*").alias("trips"))

    batch = monthly_batch(files.trip_records(spark, sf0001), "2023-02")
    computed = []
    tt.create_or_replace(batch, table)
    for change in (lambda: None, lambda: None, lambda: tt.append_batch(spark, batch.where("month = '2023-02'"), table), lambda: tt.retire_month(spark, table, "2023-02")):
        change()
        parts, months = kc.keep_current(spark, table, kept, count)
        computed.append(months)
        assert sorted(parts.collect(), key=str) == sorted(count(tt.read_table(spark, table)).select("trips", "month").collect(), key=str)
    assert "2023-02" in computed[0] and len(computed[0]) > 1 and computed[1:] == [[], ["2023-02"], []]


def test_what_a_stopped_update_leaves_is_not_counted(spark, sf0001):
    name = fresh_database(spark, "kept_stopped")
    table, kept = f"{name}.trips", f"{name}.revenue"
    tt.create_or_replace(monthly_batch(files.trip_records(spark, sf0001), "2023-01"), table)
    before = kc.revenue_kept_current(spark, table, kept).collect()
    stray = tt.read_table(spark, kept).withColumn("files", F.lit("0123456789abcdef"))
    tt.overwrite_partitions(spark, kept, stray)
    assert same_rows(kc.revenue_kept_current(spark, table, kept).collect(), before)


def test_jobs_match_duckdb(spark, sf0001):
    assert assert_same_rows(kc.run_revenue_kept_current(spark, sf0001), sf0001, kc.REVENUE_KEPT_CURRENT_SQL) > 0
    assert assert_same_rows(kc.run_running_fares_kept_current(spark, sf0001), sf0001, kc.RUNNING_FARES_KEPT_CURRENT_SQL) > 0
