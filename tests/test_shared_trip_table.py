"""Batch jobs and several streams fill one trip table."""

import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterline.plans import table_jobs
from meterline.session import fresh_database
from meterline.sources import files
from meterline.sources import trip_table as tt
from meterline.streaming import trip_streams as ts


def _rows(df):
    return Counter(tuple(row) for row in df.select(*table_jobs.TABLE_COLUMNS).collect())


def _months(df):
    return {row[0] for row in df.select("month").distinct().collect()}


@pytest.fixture
def parts(spark, data_root):
    """A folder with the trips in four, and a stream of each of two folders of it.
    The rows have repeats, and some get a null pickup for the test."""
    root = tempfile.mkdtemp(prefix="two-streams-")
    pickup = F.when(F.col("payment_type") != 2, F.col("tpep_pickup_datetime"))
    trips = files.trip_records(spark, f"{data_root}/odd").withColumn("tpep_pickup_datetime", pickup)
    for part in range(4):
        own = F.pmod(F.hash("tpep_dropoff_datetime", "fare_amount"), F.lit(4)) == part
        trips.where(own).coalesce(1).write.parquet(f"{root}/{part % 2}/{part}")

    def ingest(side, table):
        stream = spark.readStream.schema(trips.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{side}/*")
        ts.run_to_end(ts.start_table_ingest(stream, table, f"{root}/checkpoint-{side}"))

    return trips, ingest


def test_two_streams_fill_the_table_of_the_batch_jobs(spark, sf0001, parts, monkeypatch):
    trips, ingest = parts
    database = fresh_database(spark, "shared_table")
    table = f"{database}.trips"
    first = _rows(table_jobs.create_trip_table(spark, sf0001, database))
    streamed = _rows(tt.with_month(trips))
    append, calls = tt.append_batch, []

    def stops_in_the_second(session, rows, name):
        calls.append(name)
        append(session, rows.where("fare_amount < 15") if len(calls) == 2 else rows, name)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(tt, "append_batch", stops_in_the_second)
    with pytest.raises(StreamingQueryException):
        ingest(0, table)
    monkeypatch.undo()
    before = _rows(tt.read_table(spark, table))
    assert first < before < first + streamed  # the stopped batch does not show
    ingest(1, table)  # clears what the other stream has left
    ingest(0, table)
    ingest(0, table)  # nothing new
    assert _rows(tt.read_table(spark, table)) == first + streamed
    assert tt.read_table(spark, table).columns == [*files.TRIP_COLUMNS, "month"]
    have = _months(tt.read_table(spark, table))
    assert None in have
    assert spark.sql(f"SHOW PARTITIONS {tt.stored_table(spark, table)}").count() == len(have)

    tt.compact(spark, table)
    tt.append_batch(spark, table_jobs.monthly_batch(trips, "2023-02"), table)
    february = _rows(table_jobs.monthly_batch(trips, "2023-02"))
    assert _rows(tt.read_table(spark, table)) == first + streamed + february


def test_a_repeated_stream_batch_is_skipped_after_other_changes(spark, parts):
    trips, _ = parts
    table = f"{fresh_database(spark, 'repeated_batch')}.trips"
    batch = tt.with_month(trips)
    assert tt.load_from_stream(spark, table, "a", 0, batch)
    assert tt.load_from_stream(spark, table, "b", 0, batch.limit(0))
    tt.compact(spark, table)
    tt.retire_month(spark, table, "2023-01")
    left = _rows(tt.read_table(spark, table))
    assert not tt.load_from_stream(spark, table, "a", 0, batch)
    assert not tt.load_from_stream(spark, table, "b", 0, batch)
    assert _rows(tt.read_table(spark, table)) == left == _rows(batch.where("month IS DISTINCT FROM '2023-01'"))
