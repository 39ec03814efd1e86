"""Results that follow the trip table without being computed anew.

The table changes by whole months: one is appended to, restated, compacted or
retired. A kept table holds one part of a result per month, in a partition
named for the month and for the data files it was computed from. An update
computes only the months whose files have changed, and readers take only the
partitions that match the table's present files. So an update that was stopped
can simply be repeated, and nothing it left behind is ever counted.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import cents
from meterline.operators.windows import running_sum
from meterline.plans.table_jobs import FIRST_BATCH, LATER_BATCHES, ROLLING_TABLE_REFRESH_SQL, monthly_batch
from meterline.plans.trip_jobs import REVENUE_BY_ZONE_PAYMENT_SQL, RUNNING_FARE_BY_ZONE_SQL
from meterline.session import database_for
from meterline.sources import files
from meterline.sources import trip_table as tt

REVENUE_KEPT_CURRENT_SQL = REVENUE_BY_ZONE_PAYMENT_SQL.replace("FROM trip_records", f"FROM ({ROLLING_TABLE_REFRESH_SQL})")
RUNNING_FARES_KEPT_CURRENT_SQL = RUNNING_FARE_BY_ZONE_SQL.replace("FROM trip_records", f"FROM ({ROLLING_TABLE_REFRESH_SQL})")

_FILES_COLUMN = "files"


def files_by_month(spark: SparkSession, table: str) -> dict[str | None, str]:
    """A digest of the names of each month's data files. Files are never
    changed in place, so a month has the same digest only if it has the same
    rows. Nothing is read but the list of files."""
    months = tt.month_files(tt.read_table(spark, table))
    return {month: sha256("\n".join(sorted(path.rsplit("/", 1)[1] for path in own)).encode()).hexdigest()[:16] for month, own in months.items()}


def keep_current(spark: SparkSession, table: str, kept: str, compute: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[str | None]]:
    """Bring the table ``kept`` up to date with ``table``.

    ``compute`` turns the rows of some months into their part of the result,
    with the column ``month``; it must not mix months. Returns the current
    parts of all months, and the months that were computed.
    """
    current = files_by_month(spark, table)
    trips = spark.table(table)
    if not spark.catalog.tableExists(kept):
        empty = compute(trips.where(F.lit(False))).withColumn(_FILES_COLUMN, F.lit(""))
        empty.write.format("parquet").partitionBy(tt.PARTITION_COLUMN, _FILES_COLUMN).saveAsTable(kept)
    have = set()
    for (partition,) in spark.sql(f"SHOW PARTITIONS {kept}").collect():  # a row per month
        month, digest = (unquote(part.split("=", 1)[1]) for part in partition.split("/"))
        have.add((None if month == tt.NULL_PARTITION else month, digest))
    changed = [month for month, digest in current.items() if (month, digest) not in have]

    def digest_of(months: list[str | None]):
        own = F.lit(None).cast("string")
        for month in months:
            own = F.when(F.col(tt.PARTITION_COLUMN).eqNullSafe(F.lit(month)), F.lit(current[month])).otherwise(own)
        return own

    if changed:
        part = compute(trips.where(tt.in_months(changed)))
        tt.overwrite_partitions(spark, kept, part.withColumn(_FILES_COLUMN, digest_of(changed)))
    for month, digest in have - set(current.items()):
        clause = f"{tt.PARTITION_COLUMN} = {'NULL' if month is None else tt.sql_text(month)}, {_FILES_COLUMN} = {tt.sql_text(digest)}"
        spark.sql(f"ALTER TABLE {kept} DROP IF EXISTS PARTITION ({clause})")
    parts = tt.read_table(spark, kept).where(tt.in_months(current) & F.col(_FILES_COLUMN).isin([*current.values()]))
    return parts.drop(_FILES_COLUMN), changed


def revenue_kept_current(spark: SparkSession, table: str, kept: str) -> DataFrame:
    """Revenue and trips per pickup zone and payment type over the whole of
    ``table``, added up from one sum per month in ``kept``."""
    def per_month(trips: DataFrame) -> DataFrame:
        return trips.groupBy("PULocationID", "payment_type", "month").agg(F.sum(cents("total_amount")).alias("revenue_cents"), F.count("*").alias("trips"))

    months, _ = keep_current(spark, table, kept, per_month)
    return months.groupBy("PULocationID", "payment_type").agg(
        (F.sum("revenue_cents") / 100.0).alias("total_revenue"), F.sum("trips").alias("trip_count")
    )


def running_fares_kept_current(spark: SparkSession, table: str, kept: str) -> DataFrame:
    """The running fare total per pickup zone, one row per trip of ``table``.

    ``kept`` has the totals since the start of each month, and
    ``<kept>_months`` each zone's fares per month. What a zone earned in the
    months before is added when the result is read, so a change to one month
    leaves the stored rows of all others as they are.
    """
    def within_months(trips: DataFrame) -> DataFrame:
        rows = trips.select("PULocationID", "month", "tpep_pickup_datetime", "fare_amount")
        return running_sum(rows, ["PULocationID", "month"], "tpep_pickup_datetime", "fare_amount", "since_month_start")

    def per_month(trips: DataFrame) -> DataFrame:
        return trips.groupBy("PULocationID", "month").agg(F.sum(cents("fare_amount")).alias("fare_cents"))

    rows, _ = keep_current(spark, table, kept, within_months)
    months, _ = keep_current(spark, table, f"{kept}_months", per_month)
    before = Window.partitionBy("PULocationID").orderBy(F.asc_nulls_first("month")).rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(F.col("PULocationID").alias("zone"), F.col("month").alias("own_month"), F.sum("fare_cents").over(before).alias("earlier"))
    same = F.col("PULocationID").eqNullSafe(F.col("zone")) & F.col("month").eqNullSafe(F.col("own_month"))
    since = F.round(F.col("since_month_start") * 100).cast("long")
    total = F.when(since.isNotNull() | F.col("earlier").isNotNull(), F.coalesce(since, F.lit(0)) + F.coalesce("earlier", F.lit(0)))
    return rows.join(carried, same, "left").select("PULocationID", "tpep_pickup_datetime", "fare_amount", (total / 100.0).alias("running_total_fare"))


def _after_each_change(label: str, result: Callable[[SparkSession, str, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job that loads the batches one by one and retires the first month, and
    keeps a result current after each change."""
    def run(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
        name = database_for(spark, database, label)
        trips, table = files.trip_records(spark, tables_dir), f"{name}.trips"
        tt.create_or_replace(monthly_batch(trips, FIRST_BATCH), table)
        result(spark, table, f"{name}.kept")
        for batch in LATER_BATCHES:
            tt.append_batch(spark, monthly_batch(trips, batch), table)
            result(spark, table, f"{name}.kept")
        tt.retire_month(spark, table, FIRST_BATCH)
        return result(spark, table, f"{name}.kept")

    return run


run_revenue_kept_current = _after_each_change("revenue_kept_current", revenue_kept_current)
run_running_fares_kept_current = _after_each_change("running_fares_kept_current", running_fares_kept_current)
