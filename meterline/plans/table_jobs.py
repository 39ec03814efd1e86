"""Jobs that keep the month-partitioned trip table current.

Each runner works in its own database (created under the session's work
folder unless one is given), performs the table changes and returns the
table read back. Monthly batch files are represented by the rows of the
raw trip records that carry the batch's ``source_batch`` value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.differences import row_differences
from meterline.operators.validation import validate
from meterline.session import database_for, scratch_path
from meterline.sources import files
from meterline.sources import trip_table as tt

FIRST_BATCH = "2023-01"
LATER_BATCHES = ("2023-02", "2023-03")
NEXT_BATCH = "2023-04"

_WITH_MONTH_SQL = "SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM trip_records"

CREATE_TRIP_TABLE_SQL = f"SELECT * FROM ({_WITH_MONTH_SQL}) WHERE source_batch = '2023-01'"
APPEND_TRIP_BATCH_SQL = f"SELECT * FROM ({_WITH_MONTH_SQL}) WHERE source_batch IN ('2023-01', '2023-02')"
RETIRE_TRIP_MONTH_SQL = f"SELECT * FROM ({_WITH_MONTH_SQL}) WHERE month IS DISTINCT FROM '2023-02'"
ROLLING_TABLE_REFRESH_SQL = f"SELECT * FROM ({_WITH_MONTH_SQL}) WHERE month IS DISTINCT FROM '2023-01'"
RELOAD_MONTH_PARTITION_SQL = f"""
SELECT * FROM ({_WITH_MONTH_SQL}) WHERE month IS DISTINCT FROM '2023-02'
UNION ALL
SELECT * FROM ({_WITH_MONTH_SQL}) WHERE month = '2023-02' AND source_batch = '2023-02'
"""
IDEMPOTENT_BATCH_LOAD_SQL = _WITH_MONTH_SQL
COMPACT_TRIP_TABLE_SQL = _WITH_MONTH_SQL

TABLE_COLUMNS = [*files.TRIP_COLUMNS, "month"]


def monthly_batch(trips: DataFrame, batch_id: str | None) -> DataFrame:
    """The rows of one monthly batch file, or those without a batch, with
    their pickup month added."""
    return tt.with_month(trips.where(F.col("source_batch").eqNullSafe(batch_id)))


def _database(spark: SparkSession, database: str | None, label: str) -> str:
    return database_for(spark, database, label)


def _read_back(spark: SparkSession, table: str) -> DataFrame:
    return tt.read_table(spark, table).select(*TABLE_COLUMNS)


def create_trip_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Create (or replace) the trip table from the first monthly batch."""
    table = f"{_database(spark, database, 'create_trip_table')}.trips"
    trips = files.trip_records(spark, tables_dir)
    tt.create_or_replace(monthly_batch(trips, FIRST_BATCH), table)
    return _read_back(spark, table)


def append_trip_batch(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Create the table from the first batch, then append the second by name."""
    table = f"{_database(spark, database, 'append_trip_batch')}.trips"
    trips = files.trip_records(spark, tables_dir)
    tt.create_or_replace(monthly_batch(trips, FIRST_BATCH), table)
    tt.append_batch(spark, monthly_batch(trips, LATER_BATCHES[0]), table)
    return _read_back(spark, table)


def load_full_table(spark: SparkSession, trips: DataFrame, table: str) -> None:
    """Fill the table with every trip: the first batch creates it, all other
    rows, whatever their batch, are appended."""
    first = F.col("source_batch").eqNullSafe(F.lit(FIRST_BATCH))
    tt.create_or_replace(tt.with_month(trips.where(first)), table)
    tt.append_batch(spark, tt.with_month(trips.where(~first)), table)


def retire_trip_month(
    spark: SparkSession, tables_dir: str, database: str | None = None, month: str = "2023-02"
) -> DataFrame:
    """Load all batches, then delete every row of ``month``."""
    table = f"{_database(spark, database, 'retire_trip_month')}.trips"
    load_full_table(spark, files.trip_records(spark, tables_dir), table)
    tt.retire_month(spark, table, month)
    return _read_back(spark, table)


def rolling_table_refresh(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    add_batches: Sequence[str] = (FIRST_BATCH, *LATER_BATCHES),
    retire_months: Sequence[str] = ("2023-01",),
) -> DataFrame:
    """Keep a sliding window of months: create from the first batch, append
    the later ones, then retire the oldest months. The table is left in
    place for the analytic jobs that follow."""
    table = f"{_database(spark, database, 'rolling_table_refresh')}.trips"
    trips = files.trip_records(spark, tables_dir)
    first, *rest = add_batches
    tt.create_or_replace(monthly_batch(trips, first), table)
    for batch_id in rest:
        tt.append_batch(spark, monthly_batch(trips, batch_id), table)
    for month in retire_months:
        tt.retire_month(spark, table, month)
    return _read_back(spark, table)


def reload_month_partition(
    spark: SparkSession, tables_dir: str, database: str | None = None, month: str = "2023-02"
) -> DataFrame:
    """Load all batches, then restate ``month`` from its own batch file."""
    table = f"{_database(spark, database, 'reload_month_partition')}.trips"
    trips = files.trip_records(spark, tables_dir)
    load_full_table(spark, trips, table)
    tt.reload_month(spark, table, monthly_batch(trips, month), month)
    return _read_back(spark, table)


def idempotent_batch_load(
    spark: SparkSession,
    tables_dir: str,
    database: str | None = None,
    sequence: Sequence[str] = ("2023-01", "2023-02", "2023-02", "2023-03"),
) -> DataFrame:
    """Load batches in ``sequence``; a batch already recorded as loaded (such
    as a retry after a stop) adds nothing."""
    table = f"{_database(spark, database, 'idempotent_batch_load')}.trips"
    trips = files.trip_records(spark, tables_dir)
    for batch_id in sequence:
        rows = tt.with_month(trips.where(F.col("source_batch") == batch_id))
        tt.load_batch_once(spark, table, batch_id, rows)
    return _read_back(spark, table)


def compact_trip_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load all batches (each leaves files of its own per month), then
    compact every month partition into a few large files."""
    table = f"{_database(spark, database, 'compact_trip_table')}.trips"
    load_full_table(spark, files.trip_records(spark, tables_dir), table)
    tt.compact(spark, table)
    return _read_back(spark, table)


MONTHLY_TABLE_ROLLOVER_SQL = f"""
SELECT * FROM ({_WITH_MONTH_SQL}) WHERE month IS DISTINCT FROM '2023-01'
UNION ALL BY NAME
SELECT * RENAME (Airport_fee AS airport_fee), '2023-04' AS source_batch,
       strftime(tpep_pickup_datetime, '%Y-%m') AS month FROM next_trip_batch
"""


def next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next month's batch file as delivered, with the name of its batch."""
    return files.read_table_file(spark, tables_dir, "next_trip_batch").withColumn("source_batch", F.lit(NEXT_BATCH))


def monthly_table_rollover(
    spark: SparkSession, tables_dir: str, database: str | None = None, retired: str = "2023-01"
) -> DataFrame:
    """Move the full table on by a month: retire the oldest month, compact the
    others and append the next batch file as it was delivered."""
    table = f"{_database(spark, database, 'monthly_table_rollover')}.trips"
    load_full_table(spark, files.trip_records(spark, tables_dir), table)
    tt.retire_month(spark, table, retired)
    tt.compact(spark, table)
    tt.append_batch(spark, tt.with_month(next_batch(spark, tables_dir)), table)
    return _read_back(spark, table)


VALIDATE_OUTPUT_COLUMNS = [*files.TRIP_COLUMNS, "reject_reason"]


def validate_trip_batch(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Check every raw trip; valid rows go to the trip table (partitioned by
    month), failing rows to a quarantine table with their ``reject_reason``.
    The trips are checked once and written, and both tables filled from that.
    Returns both tables' rows read back, one per input row."""
    db = _database(spark, database, "validate_trip_batch")
    checked = validate(files.trip_records(spark, tables_dir), files.zone_lookup(spark, tables_dir))
    staging = scratch_path(spark, "checked_trips")
    checked.write.parquet(staging)
    checked = spark.read.parquet(staging)
    valid = tt.with_month(checked.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    tt.create_or_replace(valid, f"{db}.trips")
    rejected = checked.where(F.col("reject_reason").isNotNull()).hint("rebalance", "reject_reason")
    rejected.write.mode("overwrite").format("parquet").partitionBy("reject_reason").saveAsTable(
        f"{db}.trips_quarantine"
    )
    kept = tt.read_table(spark, f"{db}.trips").select(
        *files.TRIP_COLUMNS, F.lit(None).cast("string").alias("reject_reason")
    )
    quarantined = tt.read_table(spark, f"{db}.trips_quarantine").select(*VALIDATE_OUTPUT_COLUMNS)
    return kept.unionByName(quarantined)


def partition_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Files, bytes and rows of each month partition of ``table``.

    Uses the scan's file metadata (path and size of the file each row comes
    from), so no data column is read. Rows are first reduced to one per
    file, then to one per month.
    """
    rows = tt.read_table(spark, tt.stored_table(spark, table)).select(
        "month", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    )
    per_file = rows.groupBy("month", "file_path").agg(
        F.max("file_size").alias("bytes"), F.count(F.lit(1)).alias("rows")
    )
    return per_file.groupBy("month").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
    )


def run_partition_file_stats(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load all batches, then report each month partition's files, bytes and
    rows before and after compaction (``stage`` is ``loaded`` or
    ``compacted``), to show when a partition needs compacting."""
    table = f"{_database(spark, database, 'partition_file_stats')}.trips"
    load_full_table(spark, files.trip_records(spark, tables_dir), table)
    staged = scratch_path(spark, "partition_file_stats")
    partition_file_stats(spark, table).withColumn("stage", F.lit("loaded")).write.parquet(staged)
    tt.compact(spark, table)
    partition_file_stats(spark, table).withColumn("stage", F.lit("compacted")).write.mode("append").parquet(staged)
    return spark.read.parquet(staged).select("stage", "month", "files", "bytes", "rows")


TRIP_TABLE_CHANGES_SQL = f"""
SELECT {", ".join(TABLE_COLUMNS)}, CAST(sum(side) AS BIGINT) AS added
FROM (SELECT *, -1 AS side FROM ({APPEND_TRIP_BATCH_SQL}) UNION ALL SELECT *, 1 FROM ({ROLLING_TABLE_REFRESH_SQL}))
GROUP BY ALL HAVING sum(side) <> 0
"""


def trip_table_changes(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The rows that a month's change adds to the trip table and takes from it:
    the table with the first two batches, compared with the one that has got
    the third and lost its first month."""
    before = append_trip_batch(spark, tables_dir, database and f"{database}_before")
    after = rolling_table_refresh(spark, tables_dir, database and f"{database}_after")
    return row_differences(before, after, blocks=["month", "source_batch"])
