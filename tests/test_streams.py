import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.plans import trip_jobs
from meterline.sources import files
from meterline.streaming import run_log_stream as rl
from meterline.streaming import trip_streams as ts
from oracle import assert_same_rows


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The sf0.001 trips split into six files (two per source batch, rows
    shuffled), to drive several micro-batches and a restart."""
    root = tempfile.mkdtemp(prefix="landing-")
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    parts = trips.withColumn("__part", F.concat("source_batch", F.lit("-"), (F.rand(7) < 0.5).cast("int")))
    staged = f"{root}/staged"
    parts.write.partitionBy("__part").parquet(staged)
    folders = sorted(d for d in os.listdir(staged) if d.startswith("__part="))
    return root, staged, folders


def _land(spark, staged, folder, incoming):
    spark.read.parquet(f"{staged}/{folder}").drop("__part").coalesce(1).write.mode("overwrite").parquet(
        f"{incoming}/{folder.split('=')[1]}"
    )


def test_misdated_trips_do_not_close_later_months(spark, sf0001):
    """Monthly files arrive one by one, and the first has a trip dated months ahead."""
    root = tempfile.mkdtemp(prefix="monthly-")
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    for month in ("2023-01", "2023-02", "2023-03"):
        trips.where(F.col("source_batch") == month).coalesce(1).write.parquet(f"{root}/in/{month}")

    def stream():
        return spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/*")

    ts.run_to_end(ts.start_misdated_trips(stream(), f"{root}/misdated", f"{root}/misdated-ck"))
    ts.run_to_end(ts.start_hourly_with_watermark(stream(), f"{root}/hours", f"{root}/hours-ck"))
    hours = spark.read.parquet(f"{root}/hours")
    counted = {r.m: r.n for r in hours.groupBy(F.month("hour_start").alias("m")).agg(F.sum("trip_count").alias("n")).collect()}
    delivered = trips.where((F.col("source_batch") == "2023-03") & (F.month("tpep_pickup_datetime") == 3)).count()
    assert 0.95 * delivered < counted[3] <= delivered
    assert spark.read.parquet(f"{root}/misdated").count() == trips.where(~ts.has_possible_time()).count() > 0


def test_new_checkpoint_replaces_the_complete_result(spark, sf0001):
    root = tempfile.mkdtemp(prefix="complete-")
    for checkpoint in ("first", "second"):
        out = ts.run_streaming_revenue_by_zone_payment(spark, sf0001, sink=f"{root}/sink", checkpoint=f"{root}/{checkpoint}")
        assert_same_rows(out, sf0001, trip_jobs.REVENUE_BY_ZONE_PAYMENT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_log_stream_matches_duckdb(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(rl.run_streaming_run_metrics(spark, tables), tables, rl.STREAMING_RUN_METRICS_SQL) > 0


def test_run_log_stream_resumes_and_keeps_earlier_lines(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-log-")
    log, checkpoint = f"{root}/log", f"{root}/checkpoint"
    files.append_run_log(files.usage_log(spark, sf001), log)
    earlier = files.read_run_log(spark, log, typed=False).count()
    records = files.job_runs(spark, sf001)
    for part in range(2):
        # The second file repeats the first one's records.
        records.where(F.lit(part == 1) | (F.crc32("uuid") % 2 == 0)).coalesce(1).write.parquet(f"{root}/in/{part}")
        stream = spark.readStream.schema(records.schema).parquet(f"{root}/in/*")
        rl.run_to_end(rl.start_run_log(stream, log, checkpoint))
    lines = rl.read_streamed_lines(spark, log, checkpoint)
    added = assert_same_rows(lines, sf001, rl.STREAMING_RUN_METRICS_SQL)
    assert files.read_run_log(spark, log, typed=False).count() == earlier + added
