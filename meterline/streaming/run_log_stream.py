"""The usage log as a stream: job records become log lines as they arrive."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.plans.runs import log_rows
from meterline.session import scratch_path
from meterline.sources import files
from meterline.streaming.trip_streams import file_source_path, run_to_end, state_on_disk

# Like the batch job's log lines, but copies of a record are logged once.
STREAMING_RUN_METRICS_SQL = """
SELECT run_id, job_type, regexp_extract(name, '[^/]*$') AS batch_id,
       coalesce(runtime_info.approximate_usage.milli_dcu_seconds / 1000, 0.0) AS duration_seconds,
       coalesce(runtime_info.usage_metrics.total_dcu_hours, 0.0) AS total_dcu_hours
FROM (SELECT DISTINCT * FROM job_runs)
WHERE job_type IN ('trip_enrich', 'zone_revenue', 'payment_tips', 'zone_running_fare')
  AND regexp_extract(name, '[^/]*$') <> ''
"""


def _log_part(checkpoint: str) -> str:
    """The name that a stream's parts of the log begin with."""
    return f"stream-{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def start_run_log(records: DataFrame, log_path: str, checkpoint: str) -> StreamingQuery:
    """Append a line to the usage log for each analytic job record of the
    stream, processing what is available. Rows with equal ``uuid`` are one
    record.

    Each micro-batch is a folder of the log, named for the checkpoint and the
    micro-batch. One that is repeated after a failure replaces its own folder;
    other lines of the log are never touched.
    """
    part = _log_part(checkpoint)
    lines = log_rows(records, keep=("uuid",)).dropDuplicates(["uuid"])
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: files.write_run_log(batch, f"{log_path}/{part}-{number}", "overwrite"))
        .trigger(availableNow=True)
    )
    with state_on_disk(records.sparkSession):
        return writer.start()


def read_streamed_lines(spark: SparkSession, log_path: str, checkpoint: str) -> DataFrame:
    """The log lines that the stream with this checkpoint has appended."""
    return files.read_run_log(spark, f"{log_path}/{_log_part(checkpoint)}-*")


def run_streaming_run_metrics(
    spark: SparkSession, tables_dir: str, log_path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream the job records into the usage log and return the lines that
    the stream has appended."""
    log_path = log_path or scratch_path(spark, "usage_log")
    checkpoint = checkpoint or scratch_path(spark, "stream_run_log_checkpoint")
    path = f"{tables_dir.rstrip('/')}/job_runs.parquet"
    records = spark.readStream.schema(spark.read.parquet(path).schema).parquet(file_source_path(path))
    run_to_end(start_run_log(records, log_path, checkpoint))
    return read_streamed_lines(spark, log_path, checkpoint)
