"""Hand-built rows for the corner cases of each operator."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meterline.functions import columns as C
from meterline.plans import runs, trip_jobs
from meterline.session import fresh_database, scratch_path
from meterline.sources import files
from meterline.sources import trip_table as tt

T0 = dt.datetime(2023, 1, 5, 8, 0, 0)


def test_lookup_keys_compare_as_whole_numbers(spark):
    trips = spark.createDataFrame([(1,), (2,), (3,), (None,)], "PULocationID bigint")
    zones = spark.createDataFrame(
        [("1", "A"), ("01", "B"), (" 2 ", "C"), ("1.7", "D"), ("x", "E"), ("", "F"), (None, "G")],
        "LocationID string, Borough string",
    )
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = sorted(
            (r.PULocationID, r.PickupBorough) for r in trip_jobs.enrich_pickup_borough(trips, zones).collect()
        )
        assert got == [(1, "A"), (1, "B"), (2, "C")]
    spark.conf.unset("spark.sql.ansi.enabled")


def test_enrich_keeps_trip_column_named_like_lookup(spark):
    trips = spark.createDataFrame([(1, "mine")], "PULocationID bigint, Zone string")
    zones = spark.createDataFrame([("1", "B", "Z", "S")], "LocationID string, Borough string, Zone string, service_zone string")
    row = trip_jobs.enrich_pickup_borough(trips, zones).collect()[0]
    assert row.asDict() == {"PULocationID": 1, "Zone": "mine", "PickupBorough": "B"}


def test_csv_lookup_stays_text(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('LocationID,Borough,Zone,service_zone\n1,N/A,"a, b",\n07,B,C,D\n')
    rows = files.read_zone_lookup_csv(spark, str(path)).collect()
    assert rows[0].asDict() == {"LocationID": "1", "Borough": "N/A", "Zone": "a, b", "service_zone": None}
    assert rows[1].LocationID == "07"


def test_nulls_in_grouped_sums_and_averages(spark):
    df = spark.createDataFrame(
        [(1, 10.0), (1, None), (2, None), (None, 2.0)], "payment_type bigint, tip_amount double"
    )
    got = {r.payment_type: (r.average_tip, r.trip_count) for r in trip_jobs.tips_by_payment(df).collect()}
    assert got == {1: (10.0, 2), 2: (None, 1), None: (2.0, 1)}
    rev = df.select(
        F.col("payment_type").alias("PULocationID"), "payment_type", F.col("tip_amount").alias("total_amount")
    )
    got = {r.PULocationID: (r.total_revenue, r.trip_count) for r in trip_jobs.revenue_by_zone_payment(rev).collect()}
    assert got == {1: (10.0, 2), 2: (None, 1), None: (2.0, 1)}


def test_money_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (1e7 + 0.01,)], "a double")
    assert df.agg(C.money_sum("a")).first()[0] == 10000000.01


def test_running_total_ties_nulls_and_days(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=3)
    rows = [(7, None, 1.0), (7, t1, 10.0), (7, t1, 5.0), (7, t2, None), (7, t3, -2.0), (8, t1, None), (None, t2, 4.0)]
    df = spark.createDataFrame(rows, "PULocationID bigint, tpep_pickup_datetime timestamp_ntz, fare_amount double")
    got = sorted(
        ((r.PULocationID or 0), r.tpep_pickup_datetime or dt.datetime.min, r.fare_amount or 0, r.running_total_fare)
        for r in trip_jobs.running_fare_by_zone(df).collect()
    )
    assert [g[3] for g in got] == [4.0, 1.0, 16.0, 16.0, 16.0, 14.0, None]


def test_month_key_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.createDataFrame([(dt.datetime(2023, 2, 1, 2, 0),), (None,)], "t timestamp_ntz")
    assert [r.m for r in df.select(C.month_key("t").alias("m")).collect()] == ["2023-02", None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _batch(spark, rows, extra=None):
    schema = "tpep_pickup_datetime timestamp_ntz, fare_amount double, source_batch string"
    df = spark.createDataFrame(rows, schema)
    return tt.with_month(df if extra is None else df.withColumn(extra, F.lit(1)))


def test_table_lifecycle_rules(spark):
    db = fresh_database(spark, "edge_tables")
    table = f"{db}.trips"
    dec, jan = dt.datetime(2022, 12, 31, 23, 0), dt.datetime(2023, 1, 2)
    tt.create_or_replace(_batch(spark, [(dec, 1.0, "a"), (jan, 2.0, "a"), (None, 3.0, "a")]), table)
    # Same batch twice, columns reordered: rows doubled, matched by name.
    again = _batch(spark, [(jan, 2.0, "a")])
    tt.append_batch(spark, again.select(*reversed(again.columns)), table)
    tt.append_batch(spark, again, table)
    assert tt.read_table(spark, table).where(F.col("month") == "2023-01").count() == 3
    with pytest.raises(tt.BatchSchemaError):
        tt.append_batch(spark, _batch(spark, [(jan, 2.0, "a")], extra="surprise"), table)
    narrowing = spark.createDataFrame([(jan, 2.7, "a", 5.5)], "tpep_pickup_datetime timestamp_ntz, fare_amount double, source_batch string, month double")
    with pytest.raises(tt.BatchSchemaError):
        tt.append_batch(spark, narrowing, table)
    with pytest.raises(tt.BatchSchemaError):
        tt.append_batch(spark, again, f"{db}.missing")
    assert tt.read_table(spark, table).count() == 5
    tt.retire_month(spark, table, "2023-01")
    tt.retire_month(spark, table, "2023-01")
    left = sorted((r.month or "") for r in tt.read_table(spark, table).collect())
    assert left == ["", "2022-12"]
    # Replacing discards earlier rows and columns.
    tt.create_or_replace(
        spark.createDataFrame([(1, "2024-05")], "other bigint, month string"), table
    )
    assert tt.read_table(spark, table).columns == ["other", "month"]
    tt.retire_month(spark, table, "2024-05")
    empty = tt.read_table(spark, table)
    assert empty.count() == 0 and empty.columns == ["other", "month"]


def test_batch_loaded_once_even_after_partial_write(spark):
    db = fresh_database(spark, "edge_once")
    table = f"{db}.trips"
    jan, feb = dt.datetime(2023, 1, 2), dt.datetime(2023, 2, 3)
    b1 = _batch(spark, [(jan, 1.0, "x"), (jan, 1.0, "x")]).drop("source_batch")
    b2 = _batch(spark, [(feb, 2.0, "x"), (jan, 9.0, "x")]).drop("source_batch")
    assert tt.load_batch_once(spark, table, "2023-01", b1)
    # A stop after writing part of batch 2023-02 but before recording it.
    partial = b2.limit(1).withColumn("source_batch", F.lit("2023-02"))
    tt.append_batch(spark, partial, table)
    assert tt.load_batch_once(spark, table, "2023-02", b2)
    assert not tt.load_batch_once(spark, table, "2023-02", b2)
    rows = sorted((r.month, r.source_batch, r.fare_amount) for r in tt.read_table(spark, table).collect())
    assert rows == [("2023-01", "2023-01", 1.0), ("2023-01", "2023-01", 1.0), ("2023-01", "2023-02", 9.0), ("2023-02", "2023-02", 2.0)]


def test_usage_measures_default_to_zero(spark):
    schema = (
        "run_id string, job_type string, name string, runtime_info struct<approximate_usage: "
        "struct<milli_dcu_seconds: bigint>, usage_metrics: struct<total_dcu_hours: double>>"
    )
    rows = [
        ("r1", "zone_revenue", "a/b/c", Row(approximate_usage=Row(milli_dcu_seconds=1500), usage_metrics=Row(total_dcu_hours=0.5))),
        ("r2", "zone_revenue", "c", Row(approximate_usage=None, usage_metrics=Row(total_dcu_hours=None))),
        ("r3", "zone_revenue", "a/", None),
        ("r4", "zone_revenue", None, None),
        ("r5", "table_change", "a/b/z", None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in runs.log_rows(df).collect())
    assert got == [("r1", "zone_revenue", "c", 1.5, 0.5), ("r2", "zone_revenue", "c", 0.0, 0.0)]


def test_run_numbers_and_trend_order(spark):
    ids = ["run_12", "run_007", "s__2023-01-02T00:00:00+00:00", "manual"]
    df = spark.createDataFrame([(i, "trip_enrich", f"b{n}", " 4.5 ") for n, i in enumerate(ids)],
                               "run_id string, job_type string, batch_id string, duration_seconds string")
    got = [(r.run_number, r.duration_seconds) for r in runs.duration_trend(df).collect()]
    assert got == [(0, 4.5), (7, 4.5), (12, 4.5), (None, 4.5)]


def test_logged_numbers_parse_strictly(spark):
    texts = ["42", " 42.0 ", "1.2e3", "", None, "nan", "inf", "1e999", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(C.parse_measure("t").alias("v")).collect()] == [
        42.0, 42.0, 1200.0, None, None, None, None, None, None
    ]


def test_run_log_survives_commas_and_two_appends(spark):
    # Made-up log rows for the test; the run id contains a comma on purpose.
    path = scratch_path(spark, "edge_log")
    rows = spark.createDataFrame(
        [("backfill_2023, retry", "trip_enrich", "b-1", 1.5, 0.25)], files.RUN_LOG_SCHEMA
    )
    files.append_run_log(rows, path)
    files.append_run_log(rows, path)
    back = files.read_run_log(spark, path).collect()
    assert [tuple(r) for r in back] == [("backfill_2023, retry", "trip_enrich", "b-1", 1.5, 0.25)] * 2


def test_missing_log_is_an_error(spark):
    with pytest.raises(AnalysisException):
        files.read_run_log(spark, scratch_path(spark, "no_log")).collect()


def test_plans_stay_in_the_jvm_and_prune(spark, sf0001):
    trips = files.trip_records(spark, sf0001)
    zones = files.zone_lookup(spark, sf0001)
    enrich = trip_jobs.enrich_pickup_borough(trips, zones)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in enrich and "Python" not in enrich
    revenue = trip_jobs.revenue_by_zone_payment(trips)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<PULocationID:bigint,payment_type:bigint,total_amount:double>" in revenue
    assert revenue.count("Exchange") == 1


def test_append_allows_widening_and_rejects_narrowing(spark):
    db = fresh_database(spark, "edge_types")
    table = f"{db}.t"
    tt.create_or_replace(spark.createDataFrame([(1, "2023-01")], "VendorID bigint, month string"), table)
    tt.append_batch(spark, spark.createDataFrame([(2, "2023-01")], "VendorID int, month string"), table)
    with pytest.raises(tt.BatchSchemaError):
        tt.append_batch(spark, spark.createDataFrame([(2.7, "2023-01")], "VendorID double, month string"), table)
    assert sorted(r.VendorID for r in tt.read_table(spark, table).collect()) == [1, 2]


def test_run_log_reader_takes_a_single_legacy_file(spark, tmp_path):
    # A made-up log in the older layout: one file, one header, unquoted fields.
    legacy = tmp_path / "usage_log.csv"
    legacy.write_text(
        "run_id,job_type,batch_id,duration_seconds,total_dcu_hours\n"
        "run_1,trip_enrich,b-1,12.5,0.01\n"
        "run_2,zone_revenue,b-2,0,0\n"
    )
    rows = [tuple(r) for r in files.read_run_log(spark, str(legacy)).collect()]
    assert rows == [("run_1", "trip_enrich", "b-1", 12.5, 0.01), ("run_2", "zone_revenue", "b-2", 0.0, 0.0)]


def test_run_log_keeps_blanks_around_values(spark):
    # Made-up log line for the test, with blanks around two fields.
    path = scratch_path(spark, "edge_log_blanks")
    rows = spark.createDataFrame([("run_3", " zone_revenue", "b-9 ", " 42.0", "0")], files.RUN_LOG_TEXT_SCHEMA)
    files.append_run_log(rows, path)
    back = [tuple(r) for r in files.read_run_log(spark, path, typed=False).collect()]
    assert back == [("run_3", " zone_revenue", "b-9 ", " 42.0", "0")]
