import pytest
from pyspark.sql import functions as F

from meterline import cli
from meterline.session import fresh_database, scratch_path
from oracle import assert_same_rows


def test_scripted_day_matches_the_library(spark, sf0001):
    table = f"{fresh_database(spark, 'cli')}.trips"
    batches = {}
    for batch in ("2023-01", "2023-02"):
        path = scratch_path(spark, f"batch-{batch}")
        spark.read.parquet(f"{sf0001}/trip_records.parquet").where(F.col("source_batch") == batch).write.parquet(path)
        batches[batch] = path
    lookup = scratch_path(spark, "lookup_csv")
    spark.read.parquet(f"{sf0001}/zone_lookup.parquet").write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(lookup)
    cli.run(spark, ["table", "create", "--table", table, "--batch-file", batches["2023-01"]])
    cli.run(spark, ["table", "append", "--table", table, "--batch-file", batches["2023-02"]])
    cli.run(spark, ["table", "retire", "--table", table, "--month", "2023-01"])
    out = scratch_path(spark, "cli_revenue")
    cli.run(spark, ["job", "revenue_by_zone_payment", "--table", table, "--output", out])
    sql = (
        "SELECT PULocationID, payment_type, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue, "
        "count(*) AS trip_count FROM trip_records WHERE source_batch IN ('2023-01', '2023-02') "
        "AND strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM '2023-01' GROUP BY 1, 2"
    )
    assert_same_rows(spark.read.parquet(out), sf0001, sql)
    enriched = scratch_path(spark, "cli_enrich")
    cli.run(spark, ["job", "enrich_pickup_borough", "--table", table, "--output", enriched, "--lookup", lookup])
    assert spark.read.parquet(enriched).count() > 0


def test_usage_log_and_trend(spark, sf0001):
    log, out = scratch_path(spark, "cli_log"), scratch_path(spark, "cli_trend")
    cli.run(spark, ["log-usage", "--records", f"{sf0001}/job_runs.parquet", "--log", log])
    cli.run(spark, ["trend", "--log", log, "--output", out])
    assert spark.read.parquet(out).columns == ["job_type", "run_number", "duration_seconds"]
    assert spark.read.parquet(out).count() == spark.read.csv(log, header=True).count()


def test_missing_flag_is_reported(spark):
    with pytest.raises(SystemExit):
        cli.run(spark, ["table", "retire", "--table", "x.trips"])


def test_reload_compact_and_remaining_jobs(spark, sf0001):
    table = f"{fresh_database(spark, 'cli2')}.trips"
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    every, feb = scratch_path(spark, "all"), scratch_path(spark, "feb")
    trips.write.parquet(every)
    trips.where(F.col("source_batch") == "2023-02").write.parquet(feb)
    cli.run(spark, ["table", "create", "--table", table, "--batch-file", every])
    cli.run(spark, ["table", "reload", "--table", table, "--batch-file", feb, "--month", "2023-02"])
    cli.run(spark, ["table", "compact", "--table", table])
    from meterline.plans import table_jobs

    got = spark.table(table).select(*table_jobs.TABLE_COLUMNS)
    assert_same_rows(got, sf0001, table_jobs.RELOAD_MONTH_PARTITION_SQL)
    for job in ("tips_by_payment", "running_fare_by_zone"):
        out = scratch_path(spark, f"cli_{job}")
        cli.run(spark, ["job", job, "--table", table, "--output", out])
        assert spark.read.parquet(out).count() > 0
