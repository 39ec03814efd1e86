"""Structured Streaming jobs over arriving trip files.

Trip files land in a folder and are read as a stream (``readStream``), up to
a number of bytes per micro-batch. Progress and aggregation state live in a
checkpoint folder, so a stopped job resumes where it left off.

Other sinks than those of complete results have one sub-folder per micro-batch
id, written with ``foreachBatch``. A micro-batch that is replayed after a failure carries the same id and
overwrites its own folder, so replays never double the output:

* running aggregates (``update`` mode) append changed rows per batch; the
  current result is the row of the latest batch for each key;
* complete results (``complete`` mode) replace what the sink holds;
* de-duplicated rows (``append`` mode) are written once each.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from meterline.functions.columns import cents, floor_minutes, month_key, wall_time
from meterline.session import database_for, scratch_path
from meterline.sources import files
from meterline.sources import trip_table as tt

BATCH_ID = "micro_batch"

STREAMING_TRIP_COUNTS_SQL = """
SELECT PULocationID, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS window_start,
       count(*) AS trip_count, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""


# Hourly zone counts that a single micro-batch over all trips finalises: the
# hours that end at or before the watermark (latest pickup less two hours).
LATE_TRIP_WINDOWS_ONE_BATCH_SQL = """
WITH t AS (
    SELECT * FROM trip_records WHERE strftime(tpep_pickup_datetime, '%Y-%m') <= source_batch
), h AS (
    SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trip_count,
           CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
    FROM t GROUP BY 1, 2
)
SELECT * FROM h WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(tpep_pickup_datetime) FROM t) - INTERVAL 2 HOUR
"""


def file_source_path(path: str) -> str:
    """A path the streaming file source accepts for ``path``.

    The file source lists a folder or a glob pattern. A single file is
    turned into a pattern that matches exactly that file (its last
    character as a one-character class); folders and patterns pass as is.
    """
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet") and not any(ch in stripped for ch in "*?[{"):
        return f"{stripped[:-1]}[{stripped[-1]}]"
    return stripped


def trip_stream(spark: SparkSession, path: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Trip rows from the Parquet files at ``path`` as a stream.

    The schema is taken once from the files (a footer read); each
    micro-batch takes new files of about ``batch_bytes`` in all.
    """
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(file_source_path(path))
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has processed what is available."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB. Those that resume
    keep the state store they began with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{sink}/{BATCH_ID}={batch_id}"
        )

    return write


# --- 15-minute trip counts (update mode) ------------------------------------


def windowed_counts(stream: DataFrame, minutes: int = 15) -> DataFrame:
    """Trips and revenue per pickup zone and ``minutes``-wide window.

    No watermark: a late row still updates its window, so window state is
    kept for the life of the job (bounded by zones x windows, not by rows).
    """
    ts = F.col("tpep_pickup_datetime")
    return (
        stream.where(ts.isNotNull())
        .groupBy("PULocationID", floor_minutes(ts, minutes).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(cents("total_amount")).alias("revenue_cents"))
    )


def start_windowed_counts(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start the windowed-count stream into ``sink`` (one folder per
    micro-batch), processing what is available."""
    return (
        windowed_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )


def latest_per_key(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current rows of an update-mode sink: each key's row from its latest batch."""
    rows = spark.read.parquet(sink)
    best = F.max(F.struct(F.col(BATCH_ID), *[F.col(v) for v in values])).alias("__b")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__b.{v}").alias(v) for v in values])


def read_windowed_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The current windowed counts in ``sink``: each window's latest row,
    revenue in dollars."""
    cur = latest_per_key(spark, sink, ["PULocationID", "window_start"], ["trip_count", "revenue_cents"])
    return cur.select(
        "PULocationID", "window_start", "trip_count", (F.col("revenue_cents") / 100.0).alias("total_revenue")
    )


def run_streaming_trip_counts(
    spark: SparkSession, tables_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the trip files into 15-minute window counts (update mode) and
    return the current result: each window's latest row in the sink."""
    sink = sink or scratch_path(spark, "stream_trip_counts")
    checkpoint = checkpoint or scratch_path(spark, "stream_trip_counts_checkpoint")
    stream = trip_stream(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")
    query = start_windowed_counts(stream, sink, checkpoint)
    run_to_end(query)
    return read_windowed_counts(spark, sink)


# --- revenue per zone and payment type (complete mode) ----------------------


def revenue_totals(stream: DataFrame) -> DataFrame:
    """Running revenue (in cents) and trips per pickup zone and payment type of
    a stream."""
    return stream.groupBy("PULocationID", "payment_type").agg(
        F.sum(cents("total_amount")).alias("revenue_cents"), F.count(F.lit(1)).alias("trip_count")
    )


def start_revenue_totals(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start the revenue stream, processing what is available. Each
    micro-batch replaces the result in ``sink``."""
    return (
        revenue_totals(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda result, _: files.write_parquet(result, sink))
        .trigger(availableNow=True)
        .start()
    )


def read_revenue_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The current revenue totals in ``sink``, revenue in dollars."""
    return spark.read.parquet(sink).select(
        "PULocationID",
        "payment_type",
        (F.col("revenue_cents") / 100.0).alias("total_revenue"),
        "trip_count",
    )


def run_streaming_revenue_by_zone_payment(
    spark: SparkSession, tables_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the trip files into revenue per zone and payment type
    (complete mode) and return the current result."""
    sink = sink or scratch_path(spark, "stream_revenue")
    checkpoint = checkpoint or scratch_path(spark, "stream_revenue_checkpoint")
    stream = trip_stream(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")
    query = start_revenue_totals(stream, sink, checkpoint)
    run_to_end(query)
    return read_revenue_totals(spark, sink)


# --- exact de-duplication (append mode) -------------------------------------


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Emit each distinct row once; the seen rows are checkpointed state,
    kept on disk rather than in the executors' memory."""
    writer = (
        stream.dropDuplicates()
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
        .trigger(availableNow=True)
    )
    with state_on_disk(stream.sparkSession):
        return writer.start()


def read_sink_rows(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """Every row written to an append-mode ``sink``, with the given columns."""
    return spark.read.parquet(sink).select(*columns)


def run_streaming_dedupe_trips(
    spark: SparkSession, tables_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the trip files through exact de-duplication and return every
    row emitted so far (each distinct row once)."""
    sink = sink or scratch_path(spark, "stream_dedupe")
    checkpoint = checkpoint or scratch_path(spark, "stream_dedupe_checkpoint")
    stream = trip_stream(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")
    query = start_dedupe(stream, sink, checkpoint)
    run_to_end(query)
    return read_sink_rows(spark, sink, files.TRIP_COLUMNS)


# --- ingest into the month-partitioned table --------------------------------

def start_table_ingest(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append each micro-batch once to the trip table ``table``, which batch
    jobs and other streams may fill too
    (:func:`meterline.sources.trip_table.load_from_stream`). What is loaded
    is noted per checkpoint."""
    stream_id = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def load(batch: DataFrame, batch_id: int) -> None:
        tt.load_from_stream(batch.sparkSession, table, stream_id, batch_id, tt.with_month(batch))

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load)
        .trigger(availableNow=True)
        .start()
    )


def run_streaming_table_ingest(
    spark: SparkSession, tables_dir: str, database: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the trip files into the month-partitioned trip table, each
    micro-batch loaded once, and return the table read back."""
    table = f"{database_for(spark, database, 'streaming_table_ingest')}.trips"
    checkpoint = checkpoint or scratch_path(spark, "stream_ingest_checkpoint")
    stream = trip_stream(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")
    run_to_end(start_table_ingest(stream, table, checkpoint))
    return tt.read_table(spark, table).select(*files.TRIP_COLUMNS, "month")


# --- hourly counts with a watermark -----------------------------------------

def _epoch() -> Column:
    return wall_time(dt.datetime(1970, 1, 1))


def event_time(ts_ntz: str) -> Column:
    """A wall-clock ``timestamp_ntz`` as an instant (the wall time read as
    UTC), the type event-time watermarks require."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch(), F.col(ts_ntz)))


def has_possible_time() -> Column:
    """Whether a trip's pickup is known and no later than its batch's month."""
    return F.coalesce(month_key("tpep_pickup_datetime") <= F.col("source_batch"), F.lit(False))


def hourly_counts_with_watermark(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly trips per pickup zone, finalised once the watermark (the
    latest pickup seen minus ``delay``) passes the hour's end. Trips older
    than the watermark when they arrive are dropped, and finished hours'
    state is released, so state stays bounded. Trips without a possible time
    are left out: one dated months ahead would make all that follow late."""
    events = stream.where(has_possible_time()).withColumn("__event_time", event_time("tpep_pickup_datetime"))
    agg = (
        events.withWatermark("__event_time", delay)
        .groupBy("PULocationID", F.window("__event_time", "1 hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum(cents("total_amount")).alias("revenue_cents"))
    )
    start = F.timestamp_add("SECOND", F.unix_seconds(F.col("window.start")), _epoch())
    return agg.select(
        "PULocationID",
        start.alias("hour_start"),
        "trip_count",
        (F.col("revenue_cents") / 100.0).alias("total_revenue"),
    )


def start_hourly_with_watermark(stream: DataFrame, sink: str, checkpoint: str, delay: str = "2 hours") -> StreamingQuery:
    """Start the watermarked hourly-count stream into ``sink``, processing what
    is available."""
    return (
        hourly_counts_with_watermark(stream, delay)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )


def start_misdated_trips(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start the stream of trips that the hourly counts leave out for want of
    a possible time, for someone to look into."""
    return (
        stream.where(~has_possible_time())
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
        .trigger(availableNow=True)
        .start()
    )


def run_streaming_late_trip_windows(
    spark: SparkSession, tables_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hourly zone counts over the trip stream with a two-hour watermark.

    Finalised hours are appended to the sink; hours still open when the
    input ends stay in state until later data moves the watermark. Trips
    without a possible time go to ``<sink>-misdated``.
    """
    sink = sink or scratch_path(spark, "stream_late_windows")
    checkpoint = checkpoint or scratch_path(spark, "stream_late_windows_checkpoint")
    stream = trip_stream(spark, f"{tables_dir.rstrip('/')}/trip_records.parquet")
    run_to_end(start_misdated_trips(stream, f"{sink}-misdated", f"{checkpoint}-misdated"))
    run_to_end(start_hourly_with_watermark(stream, sink, checkpoint))
    cols = ["PULocationID", "hour_start", "trip_count", "total_revenue"]
    try:
        return read_sink_rows(spark, sink, cols)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        # No micro-batch ran (no input files): the result is empty.
        empty = "PULocationID bigint, hour_start timestamp_ntz, trip_count bigint, total_revenue double"
        return spark.createDataFrame([], empty)

